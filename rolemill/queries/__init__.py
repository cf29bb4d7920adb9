"""Named queries: each takes a SparkSession and a data directory, and returns a flat DataFrame.

Queries that write take a `target`, the warehouse root for their output tables and rejected-row
reports. Without one, they write to the shared scratch directory as a dry run. Arrays are joined
into delimited strings so that results can be exported directly to CSV or a spreadsheet.
Each module has a `<module>_sql` counterpart with equivalent DuckDB queries for the tests.
"""
