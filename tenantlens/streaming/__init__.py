"""Structured Streaming jobs that ingest files from a landing directory.

Late data must never be dropped, so watermarks cannot be used to evict state from a state store.
State is kept in lakehouse tables instead, and each micro-batch reads only the partitions it affects.
"""
