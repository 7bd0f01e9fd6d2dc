"""Load specifications: what to load, from where, into which keyed table.

A load spec names a source table (``database.table``) of kind ``jdbc`` or
``document``, the data holding its rows, the target keyed table (the source
name when unset), the key columns (the catalog's primary key when unset), the
mode (``replace`` or ``merge``), an optional read split, default columns and
the columns that choose among repeated keys.  The specs table is a small
control table; it is read to the driver as the list of jobs to run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.operators.catalog import primary_keys
from snapkeep.operators.columns import DefaultColumn


@dataclass(frozen=True)
class LoadSpec:
    spec_id: int
    source_kind: str
    source_url: str
    source_table: str
    data_table: str | None
    target_table: str | None
    key_columns: tuple[str, ...]
    load_mode: str
    lowercase_names: bool
    partition_column: str | None = None
    num_partitions: int | None = None
    default_columns: tuple[DefaultColumn, ...] = field(default_factory=tuple)
    order_columns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def target(self) -> str:
        return self.target_table or self.source_table

    @classmethod
    def from_row(cls, row) -> "LoadSpec":
        return cls(
            spec_id=int(row["spec_id"]),
            source_kind=row["source_kind"],
            source_url=row["source_url"],
            source_table=row["source_table"],
            data_table=row["data_table"],
            target_table=row["target_table"],
            key_columns=tuple(row["key_columns"] or ()),
            load_mode=row["load_mode"],
            lowercase_names=bool(row["lowercase_names"]),
            partition_column=row["partition_column"],
            num_partitions=row["num_partitions"],
            default_columns=tuple(DefaultColumn.from_row(d) for d in (row["default_columns"] or ())),
            order_columns=tuple(row["order_columns"] or ()),
        )


def read_specs(specs: DataFrame) -> list[LoadSpec]:
    """The specs in ``spec_id`` order."""
    return [LoadSpec.from_row(r) for r in specs.orderBy("spec_id").collect()]


def resolve_specs(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate every spec against the catalog before running.

    Per spec: the resolved target, the key list (the spec's when non-empty,
    else the catalog primary key in ordinal order), where the keys came from,
    and the status: 'ok' or the first failing check of 'no_data' (no data
    table), 'no_key' (no keys at all) and 'unknown_key' (a key naming no
    catalog column of the source table exactly; document sources skip this
    check).
    """
    table_id = F.concat_ws(".", "table_schema", "table_name")
    catalog_keys = primary_keys(catalog).select(table_id.alias("source_table"), F.col("key_columns").alias("catalog_keys"))
    catalog_cols = catalog.groupBy(table_id.alias("source_table")).agg(F.collect_set("column_name").alias("catalog_columns"))
    joined = specs.join(catalog_keys, "source_table", "left").join(catalog_cols, "source_table", "left")
    own = F.coalesce(F.size("key_columns"), F.lit(0)) > 0
    keys = F.when(own, F.col("key_columns")).otherwise(F.coalesce("catalog_keys", F.array().cast("array<string>")))
    known = F.coalesce("catalog_columns", F.array().cast("array<string>"))
    unknown = (F.col("source_kind") != "document") & F.exists(keys, lambda k: ~F.array_contains(known, k))
    status = (
        F.when(F.col("data_table").isNull(), F.lit("no_data"))
        .when(F.size(keys) == 0, F.lit("no_key"))
        .when(unknown, F.lit("unknown_key"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        F.col("spec_id").cast("long").alias("spec_id"),
        F.coalesce("target_table", "source_table").alias("target_table"),
        keys.alias("key_columns"),
        F.when(own, F.lit("spec")).otherwise(F.lit("catalog")).alias("key_source"),
        status.alias("status"),
    )
