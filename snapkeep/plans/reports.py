"""Reports on loads: what each extract batch changes, late updates, reconciliation.

The state of the target just before each batch is derived, not replayed: the
stored row for a key before batch ``b`` is the winner of the latest earlier
batch holding that key, else the snapshot row.  That is a ``lag`` over the
per-batch winners of one key, a window whose size is bounded by the number of
batches, joined once with the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.operators.dedup import any_null, latest_per_key, split_null_keys

BATCH = "batch_id"
EXTRACT_COLUMNS = ("batch_id", "extracted_at")


def batch_history(snapshot: DataFrame, extracts: DataFrame, keys: Sequence[str], order: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Per (batch, key): the batch's winning row ``new`` and the row stored just before, ``old``.

    ``snapshot`` and ``extracts`` are converted rows with the same column
    names; ``old`` is NULL for a key new to the table.
    """
    keys = list(keys)
    data = extracts.where(~any_null(keys)).drop("extracted_at")
    winners = latest_per_key(data, [BATCH, *keys], order)
    packed = F.struct(*[F.col(f"`{c}`") for c in compared])
    per_batch = winners.select(BATCH, *keys, packed.alias("new"))
    stored = snapshot.select(*keys, packed.alias("snap"))
    history = per_batch.join(stored, keys, "left")
    before = F.lag("new").over(Window.partitionBy(*keys).orderBy(BATCH))
    return history.select(BATCH, *keys, "new", F.coalesce(before, F.col("snap")).alias("old"))


def _same(compared: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in compared:
        cond = cond & F.col("new").getField(c).eqNullSafe(F.col("old").getField(c))
    return cond


def update_change_summary(snapshot: DataFrame, extracts: DataFrame, keys: Sequence[str], order: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Per batch: rows, NULL-key rows, distinct keys, and keys inserted, changed or unchanged."""
    keys = list(keys)
    counts = extracts.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(any_null(keys).cast("long")).alias("null_key_rows"),
    )
    history = batch_history(snapshot, extracts, keys, order, compared)
    is_new = F.col("old").isNull()
    changes = history.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(is_new.cast("long")).alias("new_keys"),
        F.sum((~is_new & ~_same(compared)).cast("long")).alias("changed_keys"),
        F.sum((~is_new & _same(compared)).cast("long")).alias("unchanged_keys"),
    )
    zero = F.lit(0).cast("long")
    return counts.join(changes, BATCH, "left").select(
        F.col(BATCH).cast("long").alias(BATCH),
        "rows",
        "null_key_rows",
        *[F.coalesce(c, zero).alias(c) for c in ("distinct_keys", "new_keys", "changed_keys", "unchanged_keys")],
    )


def late_updates(snapshot: DataFrame, extracts: DataFrame, keys: Sequence[str], order: Sequence[str], compared: Sequence[str], updated: str) -> DataFrame:
    """Batch winners applied over a newer stored version (older ``updated`` than stored)."""
    history = batch_history(snapshot, extracts, keys, order, compared)
    new_at, old_at = F.col("new").getField(updated), F.col("old").getField(updated)
    return history.where(new_at.isNotNull() & old_at.isNotNull() & (new_at < old_at)).select(
        BATCH, *keys, new_at.alias("updated_at"), old_at.alias("stored_updated_at")
    )


def version_history(snapshot: DataFrame, extracts: DataFrame, keys: Sequence[str], order: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Every version that upserts of the batches give a row: keys, version, from_batch, to_batch, then ``compared``.

    The snapshot is batch 0.  A batch starts a new version where its winning row
    is the first of its key or differs from the one before in any of
    ``compared``; ``to_batch`` is NULL for the current version.  Rows with a NULL
    key take no part.
    """
    keys = list(keys)
    values = [c for c in compared if c not in keys]
    first, _ = split_null_keys(snapshot, keys)
    later, _ = split_null_keys(extracts.drop("extracted_at"), keys)
    first = latest_per_key(first, keys, order).withColumn(BATCH, F.lit(0).cast("long"))
    later = latest_per_key(later, [BATCH, *keys], order)
    rows = first.select(BATCH, *keys, *values).unionByName(later.select(F.col(BATCH).cast("long"), *keys, *values))
    # A key has at most one row per batch.
    history = Window.partitionBy(*keys).orderBy(BATCH)
    packed = F.struct(*values)
    rows = rows.withColumn("__new", F.lag(BATCH).over(history).isNull() | ~packed.eqNullSafe(F.lag(packed).over(history)))
    return rows.where("__new").select(
        *keys,
        F.row_number().over(history).cast("long").alias("version"),
        F.col(BATCH).alias("from_batch"),
        F.lead(BATCH).over(history).alias("to_batch"),
        *values,
    )


def reconcile(source_rows: DataFrame, keys: Sequence[str], target: DataFrame, target_name: str) -> DataFrame:
    """One row: source rows, NULL-key rows, distinct non-NULL keys, target rows, and whether they match.

    Both sides go through one aggregate over their union, so the row is
    computed lazily in a single job.
    """
    keys = list(keys)
    key = F.struct(*[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)])
    source_side = source_rows.select(key.alias("key"), any_null(keys).alias("null_key"), F.lit(True).alias("from_source"))
    target_side = target.select(key.alias("key"), F.lit(False).alias("null_key"), F.lit(False).alias("from_source"))
    src = F.col("from_source")
    counts = source_side.unionByName(target_side).agg(
        F.sum(src.cast("long")).alias("source_rows"),
        F.sum((src & F.col("null_key")).cast("long")).alias("null_key_rows"),
        F.count_distinct(F.when(src & ~F.col("null_key"), F.col("key"))).alias("distinct_keys"),
        F.sum((~src).cast("long")).alias("target_rows"),
    )
    zero = F.lit(0).cast("long")
    return counts.select(
        F.lit(target_name).alias("target_table"),
        *[F.coalesce(c, zero).alias(c) for c in ("source_rows", "null_key_rows", "distinct_keys", "target_rows")],
    ).withColumn("matched", F.col("target_rows") == F.col("distinct_keys"))
