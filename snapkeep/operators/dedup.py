"""Reducing repeated keys to one deterministic row, and reporting repeats.

The winner per key is the row with the greatest ordering columns, then the
greatest remaining columns in column order, all compared descending with NULL
last.  That is one ``max`` over a struct, an aggregate: Spark combines it on
the map side before the shuffle, so a key holding a third of all rows is
reduced inside each input task rather than sent whole to one reducer, which a
``row_number()`` window would do.  The result does not depend on input order
or partitioning, and exact repeats collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WINNER = "__winner"


def _orderable(c: Column, dtype: T.DataType) -> Column:
    # Maps have no ordering; their JSON text stands in for comparison.
    if isinstance(dtype, T.MapType):
        return F.to_json(c)
    return c


def latest_per_key(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str] = ()) -> DataFrame:
    """One row per key: greatest ``order_columns`` first, then the other columns in order."""
    keys = list(keys)
    order = [c for c in order_columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    types = {f.name: f.dataType for f in df.schema.fields}
    comparable = [_orderable(F.col(f"`{c}`"), types[c]).alias(f"o{i}") for i, c in enumerate(order + rest)]
    payload = [F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(order + rest) if isinstance(types[c], T.MapType)]
    packed = F.struct(*comparable, *payload)
    reduced = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(packed).alias(_WINNER))
    values = {}
    for i, c in enumerate(order + rest):
        field = f"v{i}" if isinstance(types[c], T.MapType) else f"o{i}"
        values[c] = F.col(_WINNER).getField(field).alias(c)
    return reduced.select(*[F.col(f"`{c}`") if c in keys else values[c] for c in df.columns])


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys are all present, and rows with a NULL key (quarantine)."""
    bad = any_null(keys)
    return df.where(~bad), df.where(bad)


def duplicate_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once: ``copies`` rows, ``versions`` distinct rows.

    Rows compare over all columns with NULLs equal; ``versions = 1`` means
    repeats of one row.  Rows with a NULL key are left out.
    """
    present, _ = split_null_keys(df, keys)
    per_row = present.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
        .select(*keys, "copies", "versions")
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct full rows occurring two or more times, with their count."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
