"""hitlens: web-traffic analytics on Spark.

Collector XML and stored hits become typed Parquet tables, enriched with browser,
operating system, referrer and IP location, and reported per site by day and longer
periods.  The package also covers the data work around those reports: geo reference
imports, usage-log summaries, keyed user-table changes and a small social graph.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst plans, prunes and pushes filters into the Parquet scans.
"""

__version__ = "0.1.0"
