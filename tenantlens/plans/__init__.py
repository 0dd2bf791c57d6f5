"""Batch jobs for deployment, data loads, reports and machine learning models."""
