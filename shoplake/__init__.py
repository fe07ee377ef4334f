"""Shop analytics on Spark.

Loads an online shop's raw tables and a nested package-download log, validates them against row
contracts, writes CSV, Parquet and catalog tables, builds a star schema with data-quality checks,
and computes the sales dashboard's reports and headline figures. Every step is a DataFrame
operation, so the work is planned by Catalyst and spread across the cluster.

Layout:

- ``shoplake.functions``: column functions (date keys, date parts, value cleaning, flattening).
- ``shoplake.sources`` / ``shoplake.sinks``: reading and writing tables.
- ``shoplake.operators``: staging, star schema, reports, dashboard analytics, validation, checks.
- ``shoplake.plans``: end-to-end jobs and named queries over a folder of raw tables.
- ``shoplake.streaming``: the same ingestion and revenue logic as Structured Streaming jobs.
"""

from shoplake.session import configure

__all__ = ["configure"]
