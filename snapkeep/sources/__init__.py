"""Sources: relational tables over JDBC or as Parquet snapshots, and document exports."""
