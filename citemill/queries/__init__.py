"""Predefined queries that run each job against a folder of input tables.

Each query takes ``(spark, tables)`` and returns a DataFrame. ``tables`` is the folder containing
the Parquet tables listed in ``citemill.sources.tables``. Queries that write output use a new folder
under ``spark.checkpoint.dir`` and return the data read back from it. If a query has a SQL
equivalent, it is stored in ``sql/`` under the query's name, in the DuckDB dialect.
"""
