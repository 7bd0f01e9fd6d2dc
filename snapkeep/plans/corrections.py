"""Corrections of keyed tables: full comparison with a later snapshot, withdrawal of an extract, repair of outdated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators.columns import lowercase_columns, require_keys
from snapkeep.operators.dedup import latest_per_key
from snapkeep.plans import load_jobs
from snapkeep.plans.jobs import BATCH, EXTRACT_COLUMNS, fold_extracts
from snapkeep.sinks import keyed

FAULTY_BATCH = 6
GONE = "__gone"


def _checksums(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Per bucket its row count and the sum of its rows' hashes, which don't depend on the order of rows."""
    hashes = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in columns]).cast("decimal(38,0)"))
    return rows.groupBy(keyed.BUCKET).agg(F.struct(F.count("*"), hashes).alias(name))


def sync_snapshot(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Bring keyed table ``target`` in line with ``rows``, a full later snapshot with one row per key.

    Returns a row per key that differed: the keys, change ('inserted',
    'deleted' or 'changed') and changed_columns in table order; NULLs are equal.
    Checksums are compared per bucket first, and only buckets in which they
    differ are compared row by row and written.  An equal snapshot writes nothing.
    The report is kept as ``<target>_differences``.
    """
    info = keyed.table_info(spark, target)
    stored = spark.table(info.physical)
    columns = [c for c in stored.columns if c != keyed.BUCKET]
    keys, values = list(info.keys), [c for c in columns if c not in info.keys]
    rows = require_keys(lowercase_columns(rows).select(*[F.col(f"`{c}`").cast(stored.schema[c].dataType).alias(c) for c in columns]), keys)
    rows = rows.withColumn(keyed.BUCKET, keyed.bucket_of(keys, info.buckets))
    sums = _checksums(stored, columns, "before").join(_checksums(rows, columns, "after"), keyed.BUCKET, "full")
    buckets = [r[0] for r in sums.where(~F.col("before").eqNullSafe(F.col("after"))).select(keyed.BUCKET).collect()]  # a row per bucket

    later = rows.where(F.col(keyed.BUCKET).isin(*buckets)).drop(keyed.BUCKET).repartition(info.buckets, *keys)
    joined = (
        keyed.stored_rows(spark, info, buckets).withColumn("__old", F.lit(True)).alias("o")
        .join(later.withColumn("__new", F.lit(True)).alias("n"), keys, "full")
    )
    names = [F.when(~F.col(f"o.`{c}`").eqNullSafe(F.col(f"n.`{c}`")), F.lit(c)) for c in values]
    change = F.when(F.col("__old").isNull(), "inserted").when(F.col("__new").isNull(), "deleted").otherwise("changed")
    differing = joined.select(
        *keys,
        *[F.col(f"n.`{c}`").alias(c) for c in values],
        F.col("__new").isNull().alias(GONE),
        change.alias("__change"),
        F.when(change == "changed", F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>")).alias("__columns"),
    ).where((F.col("__change") != "changed") | (F.size("__columns") > 0))
    report = [*keys, F.col("__change").alias("change"), F.col("__columns").alias("changed_columns")]
    if not buckets:
        return differing.select(*report).limit(0)
    with keyed.staged_rows(spark, differing, target) as staged:
        keyed.publish_rows(spark, staged.select(*report), f"{target}_differences")
        keyed.upsert(spark, staged.drop("__change", "__columns"), target, deduplicate=False, deleted=GONE)
    return spark.table(f"{target}_differences")


def withdraw_batch(
    spark: SparkSession, snapshot: DataFrame, extracts: DataFrame, target: str, order: Sequence[str], batch: int
) -> keyed.KeyedTable:
    """Take an extract batch back out of keyed table ``target``, as if it had never been merged.

    ``snapshot`` and ``extracts`` are the converted rows that the table was made
    of.  Only keys whose latest batch is the withdrawn one change: they get the
    row of the batch before, else that of the snapshot, else they go.  Doing it
    again, or for a batch that never came, changes nothing.
    """
    keys = list(keyed.table_info(spark, target).keys)
    extracts = extracts.na.drop(subset=keys)
    latest = extracts.groupBy(*keys).agg(F.max(BATCH).alias(BATCH)).where(F.col(BATCH) == batch).select(*keys)
    earlier = fold_extracts(extracts.where(F.col(BATCH) != batch).join(latest, keys, "left_semi"), keys, order)
    # The snapshot counts where no other batch has the key.
    original = snapshot.join(latest, keys, "left_semi").join(earlier.select(*keys), keys, "left_anti")
    restored = require_keys(earlier.unionByName(original.select(*earlier.columns)), keys)
    changes = latest.join(restored.withColumn(GONE, F.lit(False)), keys, "left").withColumn(GONE, F.coalesce(GONE, F.lit(True)))
    return keyed.upsert(spark, changes, target, deduplicate=False, deleted=GONE)


def repair_outdated(
    spark: SparkSession, snapshot: DataFrame, extracts: DataFrame, target: str, order: Sequence[str], updated: str
) -> DataFrame:
    """Put the newest version of each row that a late extract set back to an older one into ``target`` again.

    The newest version has the latest ``updated`` time, then the highest batch.
    Returns these rows with ``replaced_<updated>``, the time of the row that each
    replaced, and keeps them as ``<target>_repairs``.
    """
    info = keyed.table_info(spark, target)
    keys = list(info.keys)
    versions = snapshot.withColumn(BATCH, F.lit(0).cast("long")).unionByName(extracts.drop(*[c for c in EXTRACT_COLUMNS if c != BATCH]))
    versions = versions.na.drop(subset=[*keys, updated])
    newest = latest_per_key(versions, keys, [updated, BATCH, *order]).drop(BATCH)
    before = f"replaced_{updated}"
    stored = keyed.stored_rows(spark, info).select(*keys, F.col(updated).alias(before))
    outdated = newest.join(stored, keys).where(F.col(before) < F.col(updated))
    keyed.publish_rows(spark, outdated, f"{target}_repairs")
    repairs = spark.table(f"{target}_repairs")
    keyed.upsert(spark, repairs.drop(before), target, deduplicate=False)
    return repairs


def withdraw_order_batch(spark: SparkSession, folder: str, batch: int = FAULTY_BATCH) -> DataFrame:
    """dw.orders with all extracts merged and then one of them withdrawn."""
    load_jobs.merge_order_updates(spark, folder)
    snapshot, extracts, _, order = load_jobs.order_history(spark, folder)
    return spark.table(withdraw_batch(spark, snapshot, extracts, "dw.orders", order, batch).name)


def repair_outdated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the merged dw.orders that late extracts had set back, with the newest version that they have again."""
    load_jobs.merge_order_updates(spark, folder)
    snapshot, extracts, _, order = load_jobs.order_history(spark, folder)
    return repair_outdated(spark, snapshot, extracts, "dw.orders", order, "updatedat")
