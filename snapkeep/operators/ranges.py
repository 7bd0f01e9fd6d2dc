"""Even read ranges: cut points at which a column's values split into ranges of about equally many rows.

Equal-width ranges put most rows into one range when keys are sparse, and they
need numbers.  Here values are first gathered into small bins with exact row
counts, and neighbouring bins are then joined into ranges.  A value that holds
many rows by itself has a bin, and if need be a range, of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins per range; the more, the closer ranges come to equal counts.
FINENESS = 32
#: Into how many parts a range with too many rows is split before its parts are counted.
FAN_OUT = 16
#: Ranges counted by one query to a source.
COUNTED_TOGETHER = 256


class Bin(NamedTuple):
    first: Any
    last: Any
    rows: int


def join_bins(bins: Iterable[Bin], n: int) -> list[Bin]:
    """At most ``n`` ranges of neighbouring bins, none above twice its even share unless it is a single bin.

    The bins are in order of values.
    """
    bins = list(bins)
    share = sum(b.rows for b in bins) / n
    ranges: list[Bin] = []
    for b in bins:
        if not ranges or ranges[-1].rows >= share or ranges[-1].rows + b.rows > 2 * share:
            ranges.append(b)
        else:
            ranges[-1] = Bin(ranges[-1].first, b.last, ranges[-1].rows + b.rows)
    return ranges


def even_value_ranges(df: DataFrame, column: str, n: int) -> list[Bin]:
    """At most ``n`` ranges of the non-NULL values of a column of any ordered type, with exact row counts.

    Rows are counted per value, values are sorted by range partitions, and a
    running sum in each partition forms the bins.  Only these, some ``32 n``,
    reach the driver.
    """
    c = F.col(f"`{column}`")
    counts = df.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count("*").alias("rows"))
    total = df.agg(F.count(c)).first()[0]
    if not total:
        return []
    most = total / n / FINENESS
    placed = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = placed.withColumn("bin", F.floor(before / most)).groupBy("part", "bin", F.when(F.col("rows") > most, F.col("value")))
    found = bins.agg(F.min("value").alias("first"), F.max("value").alias("last"), F.sum("rows").alias("rows")).collect()
    return join_bins(sorted(Bin(r["first"], r["last"], r["rows"]) for r in found), n)


def even_integer_ranges(count_rows: Callable[[Sequence[tuple[int, int]]], list[int]], lo: int, hi: int, n: int) -> list[Bin]:
    """At most ``n`` ranges of whole numbers from ``lo`` to ``hi``, from row counts that a source answers.

    ``count_rows`` gives the rows of each range ``(first, end)``, ``end`` left
    out; the ranges don't overlap and ascend.  Ranges with too many rows are split and
    counted again, so that only their rows are looked at.
    """
    bins: list[Bin] = []
    full, most = [(lo, hi + 1)], None
    while full:
        parts = []
        for first, end in full:
            step = max(1, -((first - end) // FAN_OUT))
            parts += [(at, min(at + step, end)) for at in range(first, end, step)]
        counted = [n for i in range(0, len(parts), COUNTED_TOGETHER) for n in count_rows(parts[i:i + COUNTED_TOGETHER])]
        if most is None:
            most = sum(counted) / n / 2
        full = [part for part, rows in zip(parts, counted, strict=True) if rows > most and part[1] - part[0] > 1]
        split = set(full)
        bins += [Bin(a, b - 1, rows) for (a, b), rows in zip(parts, counted, strict=True) if rows and (a, b) not in split]
    return join_bins(sorted(bins), n)
