"""martkit: batch ETL and reporting jobs on Apache Spark.

The package loads delimited, Parquet and JDBC sources into tables, builds and
refreshes an employee reporting mart with grouped reports on top, applies
tagged change sets (update, delete, conditional merge) and keeps numbered
table snapshots that can be listed, read, diffed and restored.

Every job is a DataFrame plan: Catalyst prunes columns, pushes filters into
the Parquet scans and picks the join strategy; nothing runs row by row on the
Spark driver.
"""

__version__ = "0.1.0"
