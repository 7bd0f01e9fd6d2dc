"""Catalog jobs: target types, keys, DDL and drift, for every source table at once."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from snapkeep.operators import catalog as cat
from snapkeep.sources.folder import SnapshotFolder

# Relational data tables checked against the catalog, by source table.
DATA_TABLES = {
    "shop.orders": "shop_orders",
    "shop.order_lines": "shop_order_lines",
    "shop.event_log": "shop_event_log",
}


def catalog_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog column with the warehouse type and conversion its declared type selects."""
    return cat.column_types(SnapshotFolder(spark, folder).catalog())


def catalog_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key columns of every catalog table in key order (empty when keyless)."""
    return cat.primary_keys(SnapshotFolder(spark, folder).catalog())


def catalog_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog columns per declared type, flagging types that fall back to text."""
    return cat.type_census(SnapshotFolder(spark, folder).catalog())


def catalog_target_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """The column list each keyed target table is created with."""
    return cat.target_ddl(SnapshotFolder(spark, folder).catalog())


def catalog_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns missing from or extra in each relational data table, against the catalog."""
    f = SnapshotFolder(spark, folder)
    catalog = f.catalog()
    parts = [cat.schema_drift(catalog, f.table(data), source) for source, data in DATA_TABLES.items()]
    return functools.reduce(DataFrame.unionByName, parts)


# DuckDB SQL for the catalog jobs.
_TARGET_TYPE = """
  CASE
    WHEN lower(data_type) IN ('varchar','char','text','tinytext','mediumtext','longtext','enum','set') THEN 'string'
    WHEN lower(data_type) IN ('tinyint','bool','boolean') THEN 'int'
    WHEN lower(data_type) = 'int' AND lower(column_type) LIKE '%unsigned%' THEN 'bigint'
    WHEN lower(data_type) IN ('smallint','mediumint','int') THEN 'int'
    WHEN lower(data_type) = 'bigint' AND lower(column_type) LIKE '%unsigned%' THEN 'decimal(20,0)'
    WHEN lower(data_type) = 'bigint' THEN 'bigint'
    WHEN lower(data_type) IN ('float','double','decimal') THEN 'double'
    WHEN lower(data_type) IN ('date','time') THEN 'bigint'
    WHEN lower(data_type) IN ('datetime','timestamp') THEN 'timestamp'
    WHEN lower(data_type) = 'year' THEN 'int'
    WHEN lower(data_type) = 'bit' THEN 'boolean'
    ELSE 'string' END"""

COLUMN_TYPES_SQL = f"""
SELECT table_schema, table_name, column_name, CAST(ordinal_position AS BIGINT) AS ordinal_position, data_type,
  {_TARGET_TYPE} AS target_type,
  CASE
    WHEN lower(data_type) IN ('tinyint','bool','boolean') THEN 'boolean_to_int'
    WHEN lower(data_type) = 'decimal' THEN 'decimal_to_double'
    WHEN lower(data_type) = 'date' THEN 'date_to_epoch_days'
    WHEN lower(data_type) = 'time' THEN 'datetime_to_epoch_millis'
    WHEN lower(data_type) = 'year' THEN 'year_to_int'
    WHEN lower(data_type) IN ('tinyblob','blob','mediumblob','longblob','binary','varbinary') THEN 'value_to_text'
    WHEN lower(data_type) = 'bit' THEN 'bit_to_boolean'
    ELSE 'none' END AS conversion
FROM src_columns
"""

PRIMARY_KEYS_SQL = """
SELECT table_schema, table_name,
       coalesce(list(column_name ORDER BY ordinal_position) FILTER (WHERE column_key = 'PRI'), []) AS key_columns
FROM src_columns
GROUP BY table_schema, table_name
"""

TYPE_CENSUS_SQL = """
SELECT lower(data_type) AS data_type, count(*) AS columns,
       count(DISTINCT (table_schema, table_name)) AS tables,
       lower(data_type) IN ('varchar','char','text','tinytext','mediumtext','longtext','enum','set','tinyint',
         'bool','boolean','smallint','mediumint','int','bigint','float','double','decimal','date','datetime',
         'timestamp','time','year','tinyblob','blob','mediumblob','longblob','binary','varbinary','bit') AS mapped
FROM src_columns
GROUP BY 1
"""

TARGET_DDL_SQL = f"""
SELECT table_schema, table_name,
       string_agg(lower(column_name) || ' ' || {_TARGET_TYPE} || CASE WHEN column_key = 'PRI' THEN ' not null' ELSE '' END,
                  ', ' ORDER BY (column_key = 'PRI') DESC, ordinal_position) AS ddl,
       CAST(count(*) FILTER (WHERE column_key = 'PRI') AS INTEGER) AS key_count
FROM src_columns
GROUP BY table_schema, table_name
"""

SCHEMA_DRIFT_SQL = """
WITH pairs(source_table, data_table, sch, tbl) AS (
  VALUES ('shop.orders', 'shop_orders', 'shop', 'orders'),
         ('shop.order_lines', 'shop_order_lines', 'shop', 'order_lines'),
         ('shop.event_log', 'shop_event_log', 'shop', 'event_log')),
declared AS (SELECT p.source_table, c.column_name, c.ordinal_position
             FROM pairs p JOIN src_columns c ON c.table_schema = p.sch AND c.table_name = p.tbl),
present AS (SELECT p.source_table, i.column_name
            FROM pairs p JOIN information_schema.columns i ON i.table_name = p.data_table)
SELECT coalesce(d.source_table, x.source_table) AS source_table,
       coalesce(d.column_name, x.column_name) AS column_name,
       CAST(d.ordinal_position AS BIGINT) AS ordinal_position,
       CASE WHEN d.column_name IS NOT NULL AND x.column_name IS NOT NULL THEN 'ok'
            WHEN x.column_name IS NULL THEN 'missing_in_data' ELSE 'extra_in_data' END AS status
FROM declared d FULL JOIN present x ON d.source_table = x.source_table AND lower(d.column_name) = lower(x.column_name)
"""
