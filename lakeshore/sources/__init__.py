"""Readers for the datasets, file formats and landing folders the jobs consume."""
