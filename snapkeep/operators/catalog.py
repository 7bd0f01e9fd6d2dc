"""Queries over a relational source's column catalog.

The catalog is a table with one row per source column, shaped like MySQL's
``information_schema.COLUMNS`` (``table_schema``, ``table_name``,
``column_name``, ``ordinal_position``, ``data_type``, ``column_type``,
``column_key``, ...).  Every query here answers for all catalog tables at once
as a DataFrame job; only :func:`table_columns` collects, and only the rows of
one table, which is that table's schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.functions.typemap import FALLBACK_TYPE, SOURCE_TYPES, UNSIGNED_WIDENING, target_of

TABLE = ["table_schema", "table_name"]


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[key]


def target_type_expr(data_type: Column, column_type: Column) -> Column:
    """Warehouse type for declared types, as an expression."""
    name = F.lower(data_type)
    base = F.coalesce(_lookup({k: v[0] for k, v in SOURCE_TYPES.items()}, name), F.lit(FALLBACK_TYPE[0]))
    unsigned = F.coalesce(F.lower(column_type).contains("unsigned"), F.lit(False))
    widened = _lookup(UNSIGNED_WIDENING, name)
    return F.when(unsigned & widened.isNotNull(), widened).otherwise(base)


def conversion_expr(data_type: Column) -> Column:
    name = F.lower(data_type)
    return F.coalesce(_lookup({k: v[1] for k, v in SOURCE_TYPES.items()}, name), F.lit(FALLBACK_TYPE[1]))


def column_types(catalog: DataFrame) -> DataFrame:
    """Every catalog column with its warehouse type and conversion."""
    return catalog.select(
        "table_schema",
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("long").alias("ordinal_position"),
        "data_type",
        target_type_expr(F.col("data_type"), F.col("column_type")).alias("target_type"),
        conversion_expr(F.col("data_type")).alias("conversion"),
    )


def _is_key(c: Column) -> Column:
    return F.coalesce(c == F.lit("PRI"), F.lit(False))


def primary_keys(catalog: DataFrame) -> DataFrame:
    """Primary-key column names of every table, in ordinal order; empty when keyless."""
    ordered = F.array_sort(
        F.collect_list(
            F.when(_is_key(F.col("column_key")), F.struct(F.col("ordinal_position").cast("long").alias("pos"), F.col("column_name").alias("name")))
        )
    )
    return catalog.groupBy(*TABLE).agg(F.transform(ordered, lambda s: s.getField("name")).alias("key_columns"))


def type_census(catalog: DataFrame) -> DataFrame:
    """Catalog columns and tables per lower-cased declared type, and whether it is mapped."""
    lowered = catalog.select(F.lower("data_type").alias("data_type"), *TABLE)
    mapped = F.array(*[F.lit(name) for name in SOURCE_TYPES])
    return lowered.groupBy("data_type").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_distinct(*TABLE).alias("tables"),
    ).select("data_type", "columns", "tables", F.array_contains(mapped, F.col("data_type")).alias("mapped"))


def target_ddl(catalog: DataFrame) -> DataFrame:
    """The column list a keyed target table is created with, per catalog table.

    Key columns first in ordinal order, each 'not null', then the others in
    ordinal order; names lower-cased, types from :func:`column_types`.
    """
    typed = catalog.select(
        *TABLE,
        F.col("ordinal_position").cast("long").alias("pos"),
        _is_key(F.col("column_key")).alias("is_key"),
        F.concat(
            F.lower("column_name"),
            F.lit(" "),
            target_type_expr(F.col("data_type"), F.col("column_type")),
            F.when(_is_key(F.col("column_key")), F.lit(" not null")).otherwise(F.lit("")),
        ).alias("entry"),
    )
    entries = F.array_sort(F.collect_list(F.struct((~F.col("is_key")).alias("rest"), "pos", "entry")))
    return typed.groupBy(*TABLE).agg(
        F.array_join(F.transform(entries, lambda s: s.getField("entry")), ", ").alias("ddl"),
        F.sum(F.col("is_key").cast("int")).cast("int").alias("key_count"),
    )


@dataclass(frozen=True)
class CatalogColumn:
    name: str
    position: int
    data_type: str
    column_type: str | None
    is_key: bool


def split_table_name(source_table: str) -> tuple[str, str]:
    schema, _, table = source_table.partition(".")
    if not table:
        raise ValueError(f"source table must be written 'database.table': {source_table!r}")
    return schema, table


def table_catalog(catalog: DataFrame, source_table: str) -> DataFrame:
    schema, table = split_table_name(source_table)
    return catalog.where((F.col("table_schema") == schema) & (F.col("table_name") == table))


def table_columns(catalog: DataFrame, source_table: str) -> list[CatalogColumn]:
    """The catalog rows of one table, in ordinal order (that table's schema)."""
    rows = (
        table_catalog(catalog, source_table)
        .select("column_name", "ordinal_position", "data_type", "column_type", "column_key")
        .collect()
    )
    cols = [
        CatalogColumn(r["column_name"], int(r["ordinal_position"]), r["data_type"], r["column_type"], r["column_key"] == "PRI")
        for r in rows
    ]
    return sorted(cols, key=lambda c: (c.position, c.name))


def table_primary_key(catalog: DataFrame, source_table: str) -> list[str]:
    return [c.name for c in table_columns(catalog, source_table) if c.is_key]


def schema_drift(catalog: DataFrame, data: DataFrame, source_table: str) -> DataFrame:
    """Compare a data table's columns with the catalog's, case-insensitively.

    One row per column name found on either side, with status 'ok',
    'missing_in_data' or 'extra_in_data'.
    """
    spark = data.sparkSession
    declared = table_catalog(catalog, source_table).select(
        F.col("column_name").alias("catalog_name"),
        F.col("ordinal_position").cast("long").alias("ordinal_position"),
        F.lower("column_name").alias("match"),
    )
    present = spark.createDataFrame([(name, name.lower()) for name in data.columns], "data_name string, match string")
    joined = declared.join(present, "match", "full")
    return joined.select(
        F.lit(source_table).alias("source_table"),
        F.coalesce("catalog_name", "data_name").alias("column_name"),
        "ordinal_position",
        F.when(F.col("catalog_name").isNotNull() & F.col("data_name").isNotNull(), F.lit("ok"))
        .when(F.col("data_name").isNull(), F.lit("missing_in_data"))
        .otherwise(F.lit("extra_in_data"))
        .alias("status"),
    )


def target_schema(columns: list[CatalogColumn]) -> T.StructType:
    """The warehouse schema of one table: each column's target type, in ordinal order, all nullable."""
    return T.StructType(
        [T.StructField(c.name, T.DataType.fromDDL(target_of(c.data_type, c.column_type)[0])) for c in sorted(columns, key=lambda c: c.position)]
    )
