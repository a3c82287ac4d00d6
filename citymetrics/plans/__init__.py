"""Jobs over the stored tables.

Each public function takes ``(spark, tables_dir)`` (plus optional parameters),
reads the tables it needs from ``tables_dir`` and returns a DataFrame.  Most
are lazy; jobs with side effects (landing files, upserts, logs) perform their
writes and return the resulting table read back.

Where a job's result can be stated in plain SQL, the module also carries that
statement as a ``*_SQL`` constant, written for DuckDB over the same tables
registered as views; the test suite checks the Spark job against it.
"""
