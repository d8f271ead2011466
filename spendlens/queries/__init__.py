"""Entry points for all reports and jobs, each taking a SparkSession and a snapshot directory.

Snapshots are read-only. Jobs that write data run on a copy, in a new warehouse under the session's
shared directory. Where a result can be expressed in SQL, the matching ``*_sql`` module provides a
DuckDB reference query that the tests compare against.
"""
