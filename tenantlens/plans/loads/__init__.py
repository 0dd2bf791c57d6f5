"""Load the tenant extracts into a raw JSON layer and curated Parquet tables."""
