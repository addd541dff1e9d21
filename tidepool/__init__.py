"""tidepool: warehouse-style ELT on Spark.

Loads staged files under error policies, shreds semi-structured documents,
captures and merges changes, answers as-of queries, keeps type 2 history and
reporting models up to date, and publishes masked, row-filtered data by role.
Every operator is a function from DataFrames to DataFrames; the jobs in
``tidepool.plans`` compose them over a folder of Parquet tables.
"""

__all__ = ["session"]
