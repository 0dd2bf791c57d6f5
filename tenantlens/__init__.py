"""A monitoring lakehouse for the tenants of a reporting platform, built on Apache Spark."""

__version__ = "0.1.0"
