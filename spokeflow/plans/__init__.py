"""Named, runnable queries over a folder of source tables.

Each public function takes ``(spark, source_dir, **parameters)``, reads the
tables it needs from ``source_dir`` and returns the result as a DataFrame.
Where a query's result can be stated in plain SQL, the SQL sits beside it as a
constant ending in ``_SQL``; the test suite runs it with DuckDB over the same
tables and compares.
"""
