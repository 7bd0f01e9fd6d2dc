"""Merges of later extracts on a composite key, merge progress, and what the merged tables say of each other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators.catalog import table_columns
from snapkeep.operators.columns import add_default_columns, lowercase_columns
from snapkeep.operators.dedup import latest_per_key, split_null_keys
from snapkeep.operators.normalize import normalize_relational
from snapkeep.plans import jobs, load_jobs
from snapkeep.plans.runner import RunLog
from snapkeep.sinks import keyed
from snapkeep.sources.folder import SnapshotFolder

LINE_EXTRACTS = "shop_order_line_updates"


def merge_order_line_updates(spark: SparkSession, folder: str) -> DataFrame:
    """dw.order_lines from the snapshot, then its daily extracts upserted on (order_id, line_no).

    The highest batch wins per key; within a batch the row pulled last, then the
    greater values as extracted.  All batches are one rewrite of the table, and
    rows without a whole key are set aside with their batch.
    """
    load_jobs.load_order_lines_snapshot(spark, folder)
    f = SnapshotFolder(spark, folder)
    spec, catalog = f.spec(load_jobs.ORDER_LINES_SPEC), f.catalog()
    keys = jobs.spec_keys(spec, catalog)
    good, bad = split_null_keys(f.table(LINE_EXTRACTS), keys)
    jobs.save_quarantine(spark, bad, spec.target)
    winners = latest_per_key(good, keys, jobs.EXTRACT_COLUMNS).drop(*jobs.EXTRACT_COLUMNS)
    rows = lowercase_columns(normalize_relational(winners, table_columns(catalog, spec.source_table)))
    rows = add_default_columns(rows, spec.default_columns)
    return spark.table(keyed.upsert(spark, rows, spec.target, deduplicate=False).name)


def merge_order_updates_with_progress(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders from the snapshot, then all extracts in one rewrite, with a log row per applied batch."""
    load_jobs.build_orders(spark, folder)
    f = SnapshotFolder(spark, folder)
    spec = f.spec(load_jobs.ORDER_EXTRACTS_SPEC)
    progress, run_id = RunLog(spark, "dw.merge_log"), uuid.uuid4().hex

    def record(batch_id: int) -> None:
        entry = dict(spec_id=spec.spec_id, target_table=spec.target, load_mode=spec.load_mode)
        progress.append(run_id=run_id, step="batch", batch_id=int(batch_id), status="applied", **entry)

    return spark.table(jobs.merge_extract_batches(spark, spec, f.source(spec), f.catalog(), on_batch=record).name)


def missing_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that merged warehouse lines refer to but merged dw.orders lacks, to fetch them again."""
    orders = load_jobs.merge_order_updates(spark, folder).select(F.col("orderid").alias("order_id"))
    lines = merge_order_line_updates(spark, folder).groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.coalesce("is_deleted", F.lit(False))).alias("deleted_lines"),
        F.min("created_at").alias("first_created_at"),
    )
    return lines.join(orders, "order_id", "left_anti")
