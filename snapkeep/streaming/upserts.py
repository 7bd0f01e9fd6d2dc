"""Streaming upserts into keyed tables with Structured Streaming.

Rows arrive in any order and grouping.  The winner per key is kept by a
streaming aggregation, ``max`` over a struct of the ordering columns and the
row, in update mode: each micro-batch emits the current global winner of
every key it touched, whatever order its rows came in.  ``foreachBatch``
upserts those winners into the keyed table, replacing whole rows.  Both steps
are restart-safe: the checkpoint holds the source offsets and the aggregation
state, and a micro-batch replayed after a stop upserts the same winners
again, which leaves the table as it was.  Rows that can never be loaded (NULL
keys, unparsable lines) go to a quarantine table, one partition per
micro-batch, overwritten on replay so nothing is repeated.

The aggregation state holds one winning row per key seen in the stream; use
the RocksDB state store provider for large key spaces.  Each micro-batch
upsert rewrites the buckets of its keys, so give large tables many buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapkeep.operators.catalog import CatalogColumn
from snapkeep.operators.columns import DefaultColumn, add_default_columns, lowercase_columns, require_keys
from snapkeep.operators.dedup import split_null_keys
from snapkeep.operators.normalize import normalize_relational
from snapkeep.plans.jobs import flatten_members, quarantine_name
from snapkeep.sources.collections import MEMBER_DOCUMENT
from snapkeep.sinks import keyed
from snapkeep.sources import documents as docsrc

EPOCH = "epoch_id"
BATCH = "batch_id"
EXTRACT_COLUMNS = ("batch_id", "extracted_at")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_checkpoint(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/snapkeep/{name}/{uuid.uuid4().hex}"


def write_epoch(df: DataFrame, checkpoint: str, name: str, epoch_id: int) -> None:
    """Write one micro-batch's rows next to the stream's checkpoint and show all of them as ``name``.

    Each micro-batch has a folder of its own, replaced if the batch is replayed,
    and the rows of earlier ones stay.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.rpartition('.')[0]}`")
    folder = f"{checkpoint}/set_aside"
    df.write.mode("overwrite").parquet(f"{folder}/{EPOCH}={epoch_id}")
    shown = ", ".join(f"`{c}`" for c in df.columns)
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT {shown} FROM parquet.`{folder}`")


def create_document_target(
    spark: SparkSession,
    target: str,
    defaults: Sequence[DefaultColumn],
    schema: T.StructType | None = None,
    buckets: int = keyed.DEFAULT_BUCKETS,
) -> None:
    """An empty keyed table for the documents of a new stream, in place of what ``target`` held."""
    none = docsrc.document_lines(spark.createDataFrame([], "doc string"))
    keyed.create_keyed_table(spark, flatten_members(none, schema or MEMBER_DOCUMENT, defaults), target, ["_id"], buckets, override=True)


def _upsert_or_create(spark: SparkSession, winners: DataFrame, target: str, keys: Sequence[str], order: Sequence[str], buckets: int) -> None:
    if keyed.table_info(spark, target) is None:
        keyed.publish(spark, keyed.prepare_keyed(winners, keys, order), target, list(keys), buckets)
    else:
        keyed.upsert(spark, winners, target, deduplicate=False)


def start_extract_upserts(
    spark: SparkSession,
    extracts: DataFrame,
    columns: Sequence[CatalogColumn],
    target: str,
    keys: Sequence[str],
    order: Sequence[str],
    defaults: Sequence[DefaultColumn],
    checkpoint: str,
    available_now: bool = True,
    buckets: int = keyed.DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Keep keyed table ``target`` current from a stream of extract rows.

    Per key the row of the highest batch wins, then the greatest ``order``
    columns, then the greatest remaining columns, as the batch merge does.
    Returns the upsert query and the NULL-key quarantine query.
    """
    keys = [k.lower() for k in keys]
    order = [c.lower() for c in order]
    rows = add_default_columns(lowercase_columns(normalize_relational(extracts, columns)), defaults)
    good, bad = split_null_keys(rows, keys)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    quarantine = (
        bad.writeStream.foreachBatch(lambda df, epoch: write_epoch(df, checkpoint, quarantine_name(target), epoch))
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger)
        .start()
    )
    data = good.drop(*[c for c in EXTRACT_COLUMNS if c != BATCH])
    rest = [c for c in data.columns if c not in keys and c != BATCH and c not in order]
    ranked = [BATCH, *order, *rest]
    best = data.groupBy(*keys).agg(F.max(F.struct(*[F.col(f"`{c}`") for c in ranked])).alias("__w"))
    value_cols = [c for c in data.columns if c not in keys and c != BATCH]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        winners = batch.select(*keys, *[F.col("__w").getField(c).alias(c) for c in value_cols])
        _upsert_or_create(spark, winners, target, keys, order, buckets)

    upserts = (
        best.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/upserts")
        .trigger(**trigger)
        .start()
    )
    return [upserts, quarantine]


def start_change_feed(
    spark: SparkSession,
    changes: DataFrame,
    columns: Sequence[CatalogColumn],
    target: str,
    keys: Sequence[str],
    deleted: str,
    defaults: Sequence[DefaultColumn],
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep keyed table ``target`` current from a stream of changes, deletions among them, that arrive in any order.

    Per key one change decides: that of the highest batch, within it the one
    extracted last, then the greatest values as extracted.  If its column
    ``deleted`` is true, the row is removed.  The deciding change stays in the
    stream's state, so an older one that comes later neither overwrites nor
    revives a row.  Returns the upsert query and the NULL-key quarantine query.
    """
    good, bad = split_null_keys(changes, keys)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    quarantine = (
        bad.writeStream.foreachBatch(lambda df, epoch: write_epoch(df, checkpoint, quarantine_name(target), epoch))
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger)
        .start()
    )
    rest = [c for c in changes.columns if c not in keys and c not in EXTRACT_COLUMNS]
    deciding = good.groupBy(*keys).agg(F.max(F.struct(*EXTRACT_COLUMNS, *rest)).alias("__w"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*keys, *[F.col("__w").getField(c).alias(c) for c in rest], F.coalesce(f"__w.{deleted}", F.lit(False)).alias("__gone"))
        rows = add_default_columns(lowercase_columns(normalize_relational(rows, columns)), defaults)
        keyed.upsert(spark, rows, target, deduplicate=False, deleted="__gone")

    upserts = (
        deciding.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/upserts")
        .trigger(**trigger)
        .start()
    )
    return [upserts, quarantine]


def start_document_upserts(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    defaults: Sequence[DefaultColumn],
    checkpoint: str,
    schema: T.StructType = MEMBER_DOCUMENT,
    column: str = "doc",
    order_field: str = "updatedAt",
    available_now: bool = True,
    buckets: int = keyed.DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Keep keyed table ``target`` current, by ``_id``, from a stream of export lines.

    Per ``_id`` the document with the latest ``order_field`` wins, then the
    greater line text.  Bad lines go to ``<target>_quarantine``.
    """
    classified = docsrc.with_key(docsrc.classify_lines(lines, column))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    bad = classified.where(F.col(docsrc.REASON).isNotNull()).select(docsrc.LINE, docsrc.REASON)
    quarantine = (
        bad.writeStream.foreachBatch(lambda df, epoch: write_epoch(df, checkpoint, quarantine_name(target), epoch))
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger)
        .start()
    )
    docs = classified.where(F.col(docsrc.REASON).isNull())
    ranked = docs.select(
        docsrc.document_id(F.col(docsrc.PARSED)).alias("__id"),
        F.struct(docsrc.document_instant(F.col(docsrc.PARSED), order_field).alias("t"), F.col(docsrc.LINE).alias("l")).alias("__o"),
    )
    best = ranked.groupBy("__id").agg(F.max("__o").alias("__w"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        winners = batch.select(F.col("__w.l").alias(docsrc.LINE)).select(
            docsrc.LINE, F.try_parse_json(F.col(docsrc.LINE)).alias(docsrc.PARSED)
        )
        rows = require_keys(flatten_members(winners, schema, defaults), ["_id"])
        _upsert_or_create(spark, rows, target, ["_id"], [], buckets)

    upserts = (
        best.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/upserts")
        .trigger(**trigger)
        .start()
    )
    return [upserts, quarantine]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
