"""Ready-to-run jobs over a folder of the project's tables.

Each job is a function `(spark, tables_dir) -> DataFrame` that reads the tables
it needs from `<tables_dir>/<table>.parquet` and returns its result lazily.
Where a job's result can be stated in SQL, a DuckDB query over the same tables
(registered as views under their names) sits beside it as a constant ending in
`_SQL`; the test-suite compares the two.
"""
