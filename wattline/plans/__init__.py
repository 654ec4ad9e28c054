"""Jobs over a folder of meter tables: each function takes (spark, root), where
``root`` holds ``<table>.parquet`` files, and returns the job's result DataFrame.

Modules may also carry DuckDB SQL constants that state the same result over the
same tables (registered as views under their table names); the test-suite
compares each job with its SQL.
"""
