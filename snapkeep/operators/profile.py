"""Profiles and audits that plan a load: key bounds, range skew, column profiles.

Each is one or two aggregate passes.  Where a result needs a scalar first (the
bounds of a key, the total row count) that scalar is the only thing collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from snapkeep.functions.convert import convert, value_to_text
from snapkeep.functions.typemap import NULL_REPLACEMENTS, target_of
from snapkeep.operators.catalog import CatalogColumn


def key_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: the minimum and maximum of a column, NULLs ignored."""
    c = F.col(f"`{column}`")
    return df.agg(F.min(c).alias("min_key"), F.max(c).alias("max_key"))


def collect_bounds(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    row = key_bounds(df, column).first()
    return row["min_key"], row["max_key"]


def range_number(c: Column, lo: int, hi: int, n: int) -> Column:
    """floor(n * (c - lo) / (hi - lo + 1)), exactly.

    Range i starts at the cut lo + ceil(i * width / n), computed in Python
    integers, so the number is a chain of comparisons with no division that
    could round across a range boundary.
    """
    number = F.lit(0)
    for i, cut in enumerate(range_cuts(lo, hi, n), start=1):
        number = F.when(c >= F.lit(cut), F.lit(i)).otherwise(number)
    return F.when(c.isNotNull(), number)


def range_cuts(lo: int, hi: int, n: int) -> list[int]:
    """Lower bounds of ranges 1..n-1 of :func:`range_number`: lo + ceil(i * width / n)."""
    width = hi - lo + 1
    return [lo + -((-i * width) // n) for i in range(1, n)]


def range_partition_skew(df: DataFrame, column: str, n: int = 16) -> DataFrame:
    """Rows, smallest and largest key in each of ``n`` equal-width key ranges.

    All ranges 0..n-1 appear, empty ones with 0 rows and NULL bounds.
    """
    spark = df.sparkSession
    lo, hi = collect_bounds(df, column)
    ranges = spark.range(n).select(F.col("id").cast("int").alias("range_no"))
    if lo is None:
        return ranges.select("range_no", F.lit(0).cast("long").alias("rows"), F.lit(None).cast("long").alias("min_id"), F.lit(None).cast("long").alias("max_id"))
    c = F.col(f"`{column}`")
    counted = (
        df.where(c.isNotNull())
        .groupBy(range_number(c, lo, hi, n).alias("range_no"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min(c).alias("min_id"), F.max(c).alias("max_id"))
    )
    return ranges.join(F.broadcast(counted), "range_no", "left").select(
        "range_no", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "min_id", "max_id"
    )


def balanced_range_bounds(df: DataFrame, column: str, n: int = 16, accuracy: int = 10_000) -> DataFrame:
    """``n - 1`` approximate cut points splitting the non-NULL keys into equal counts.

    One mergeable quantile-sketch aggregate; the rank error is about
    ``1 / accuracy`` of the row count.
    """
    fractions = [i / n for i in range(1, n)]
    cuts = df.agg(F.percentile_approx(F.col(f"`{column}`"), fractions, accuracy).alias("cuts"))
    return cuts.select(F.posexplode("cuts").alias("pos", "cut_value")).select(
        (F.col("pos") + 1).cast("int").alias("cut_no"), F.col("cut_value").cast("long").alias("cut_value")
    )


def _unpivot(row_df: DataFrame, entries: list[Column]) -> DataFrame:
    return row_df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _sketchable(c: Column, dtype: T.DataType) -> Column:
    # The sketch takes integers, text and bytes, and skips empty text and
    # bytes; one leading byte keeps values distinct and makes '' count.  Other
    # types are counted by their exact text.
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return c.cast("int")
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit(bytearray(b"\x01")), c)
    return F.concat(F.lit("\u0001"), c.cast("string"))


def column_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: all rows, NULL rows and an approximate distinct count.

    One aggregate pass over all columns.  Distinct counts come from mergeable
    HyperLogLog sketches of ``2**lg_k`` buckets (about 0.8% relative error at
    the default), combined per task before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs += [F.count(c).alias(f"n{i}"), F.hll_sketch_agg(_sketchable(c, field.dataType), lg_k).alias(f"d{i}")]
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("__rows").alias("rows"),
            (F.col("__rows") - F.col(f"n{i}")).alias("null_rows"),
            F.hll_sketch_estimate(F.col(f"d{i}")).cast("long").alias("approx_distinct"),
        )
        for i, name in enumerate(df.columns)
    ]
    return _unpivot(totals, entries)


def top_key_counts(df: DataFrame, column: str, top: int = 20) -> DataFrame:
    """The ``top`` values holding most rows (ties to the smaller value), with share of all rows."""
    c = F.col(f"`{column}`")
    total = df.count()
    counts = df.groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.orderBy(F.col("rows").desc(), F.col(column).asc_nulls_last()).limit(top)
    order = Window.orderBy(F.col("rows").desc(), F.col(column).asc_nulls_last())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(column),
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
    )


def fffd_count(text: Column) -> Column:
    """Number of U+FFFD characters (bytes EF BF BD) in a possibly invalid UTF-8 string."""
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\ufffd"), F.lit("")))) / 3).cast("int")


def blob_utf8_audit(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose bytes are not valid UTF-8, with byte length and replacements made."""
    raw = F.col(f"`{column}`").cast("string")
    converted = value_to_text(F.col(f"`{column}`"), df.schema[column].dataType)
    return df.where(F.col(f"`{column}`").isNotNull() & ~F.is_valid_utf8(raw)).select(
        F.col(f"`{key}`"),
        F.octet_length(F.col(f"`{column}`")).cast("int").alias("blob_bytes"),
        (fffd_count(converted) - fffd_count(raw)).cast("int").alias("replaced"),
    )


def conversion_null_audit(df: DataFrame, columns: Sequence[CatalogColumn]) -> DataFrame:
    """NULLs each value-replacing conversion fills, and real values that look the same.

    One aggregate pass over all such columns of the table.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    audited = []
    for col in columns:
        if col.name not in types:
            continue
        target, conversion = target_of(col.data_type, col.column_type)
        if conversion in NULL_REPLACEMENTS:
            audited.append((col.name, target, conversion, NULL_REPLACEMENTS[conversion]))
    aggs = []
    for i, (name, target, conversion, replacement) in enumerate(audited):
        c = F.col(f"`{name}`")
        value = convert(c, types[name], conversion, target)
        same = c.isNotNull() & (value == F.lit(replacement).cast(target))
        aggs += [
            F.sum(c.isNull().cast("long")).alias(f"n{i}"),
            F.sum(same.cast("long")).alias(f"l{i}"),
        ]
    if not audited:
        return df.sparkSession.createDataFrame([], "column_name string, replacement string, null_rows bigint, lookalike_rows bigint")
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(replacement).alias("replacement"),
            F.coalesce(F.col(f"n{i}"), F.lit(0).cast("long")).alias("null_rows"),
            F.coalesce(F.col(f"l{i}"), F.lit(0).cast("long")).alias("lookalike_rows"),
        )
        for i, (name, _, _, replacement) in enumerate(audited)
    ]
    return _unpivot(totals, entries)
