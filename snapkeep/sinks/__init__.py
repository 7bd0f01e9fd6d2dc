"""Keyed warehouse tables: bucketed Parquet versions published atomically, with upserts."""
