"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist data write to a new workspace under ``spark.checkpoint.dir`` and return the
data read back from it. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
