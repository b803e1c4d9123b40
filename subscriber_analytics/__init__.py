"""Subscriber analytics on Spark.

Loads raw user rows from CSV drops, normalises and quarantines them, keeps
the warehouse users table, computes the revenue, inactivity and geography
reports, dashboard breakdowns and data checks, and publishes results as
Parquet, CSV and catalog tables. Every operator is a DataFrame
transformation planned by Spark.
"""

__version__ = "0.1.0"
