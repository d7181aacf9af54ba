"""Named queries over a directory of input tables.

Each query takes ``(spark, tables_dir)``, passes the tables to operators or jobs and returns a
DataFrame. Queries that write output use a new directory under ``spark.checkpoint.dir`` and return
the written data; input tables are never modified. Where a query can be expressed in plain SQL, the
matching ``_sql`` module provides a DuckDB reference implementation, and the tests compare the two.
"""
