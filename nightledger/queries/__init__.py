"""Entry points for running every job and analysis on a snapshot (a folder of Parquet tables).

Each function takes ``(spark, folder)`` and returns a DataFrame. The snapshot is read-only; jobs that write
data use a new warehouse in the session's shared folder. The companion ``<module>_sql`` modules define the
expected results in DuckDB SQL, and the tests compare the two implementations.
"""
