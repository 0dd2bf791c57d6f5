"""Models trained on the extracts: forecasting, risk scoring, clustering and anomaly detection."""
