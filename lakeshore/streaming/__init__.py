"""Structured Streaming jobs: append tables, replace-on-trigger tables and the
bronze, silver and gold pipelines built from them."""
