"""Output sinks: Parquet folders, database tables and the staging area."""
