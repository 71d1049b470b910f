"""Readers and writers for Parquet, CSV, scratch storage and incrementally updated tables."""
