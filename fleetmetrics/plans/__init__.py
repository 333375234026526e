"""Built-in queries. Each takes a SparkSession and a directory of telemetry tables.

Most have a reference implementation of the same name in ``sql``, written in plain DuckDB SQL and
not optimized for scale. The tests compare each query's result with its reference SQL.
"""
