"""Built-in queries: functions that take a SparkSession and the directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and register their
tables in the session catalog. To write to a custom location, call the underlying job in
``cartloom.plans`` or ``cartloom.streaming``. The files in ``sql/`` compute the same results in
DuckDB SQL and serve as an independent reference implementation for tests.
"""
