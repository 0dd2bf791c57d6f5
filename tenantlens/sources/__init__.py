"""Input schemas and readers that return typed DataFrames."""
