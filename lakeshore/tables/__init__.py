"""Versioned tables stored as Parquet folders plus a small history table."""
