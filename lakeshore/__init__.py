"""lakeshore: lakehouse ELT jobs on stock Apache Spark.

The package reads JSON, CSV and Parquet drops, reshapes nested records,
applies updates, merges and change feeds to versioned Parquet tables, checks
data-quality rules and runs bronze, silver and gold pipelines in batch or with
Structured Streaming. Every job is a DataFrame plan that Catalyst optimizes;
no job collects data rows to the driver.
"""

__all__ = ["session"]
