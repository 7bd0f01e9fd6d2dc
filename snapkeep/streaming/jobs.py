"""Streaming loads over a snapshot folder: its tables read as unbounded streams.

Each job first makes sure the target exists as the batch load leaves it (the
order snapshot for the order stream), then runs the stream until every
available row is processed and returns the target table.  A fresh checkpoint
under the session's ``spark.checkpoint.dir`` is used per call; to resume a
stopped stream, call the ``start_*`` functions of
:mod:`snapkeep.streaming.upserts` again with the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapkeep.operators.catalog import table_columns
from snapkeep.plans import load_jobs
from snapkeep.plans.jobs import spec_keys
from snapkeep.plans.merge_jobs import LINE_EXTRACTS
from snapkeep.sources.folder import SnapshotFolder
from snapkeep.streaming.upserts import (
    await_all,
    create_document_target,
    new_checkpoint,
    start_change_feed,
    start_document_upserts,
    start_extract_upserts,
)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder, read as a stream of new files."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    # A pattern that matches only this name: as a plain path, a table of one file couldn't be streamed.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders from the snapshot, then kept current from the extract rows as a stream."""
    load_jobs.build_orders(spark, folder)
    f = SnapshotFolder(spark, folder)
    spec = f.spec(load_jobs.ORDER_EXTRACTS_SPEC)
    catalog = f.catalog()
    queries = start_extract_upserts(
        spark,
        table_stream(spark, folder, spec.data_table),
        table_columns(catalog, spec.source_table),
        spec.target,
        spec_keys(spec, catalog),
        spec.order_columns,
        spec.default_columns,
        new_checkpoint(spark, "stream_order_updates"),
    )
    await_all(queries)
    return spark.table(spec.target)


def stream_order_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """dw.order_lines from the snapshot, then kept current from line changes as a stream, deletions included."""
    load_jobs.load_order_lines_snapshot(spark, folder)
    f = SnapshotFolder(spark, folder)
    spec, catalog = f.spec(load_jobs.ORDER_LINES_SPEC), f.catalog()
    queries = start_change_feed(
        spark,
        table_stream(spark, folder, LINE_EXTRACTS),
        table_columns(catalog, spec.source_table),
        spec.target,
        spec_keys(spec, catalog),
        "is_deleted",
        spec.default_columns,
        new_checkpoint(spark, "stream_order_line_changes"),
    )
    await_all(queries)
    return spark.table(spec.target)


def stream_member_docs(spark: SparkSession, folder: str) -> DataFrame:
    """dw.members kept current, by _id, from the export lines as a stream.

    As the stream begins anew, so does the table: empty, with the declared fields.
    """
    f = SnapshotFolder(spark, folder)
    spec = f.spec(load_jobs.MEMBERS_SPEC)
    create_document_target(spark, spec.target, spec.default_columns)
    queries = start_document_upserts(
        spark,
        table_stream(spark, folder, spec.data_table),
        spec.target,
        spec.default_columns,
        new_checkpoint(spark, "stream_member_docs"),
    )
    await_all(queries)
    return spark.table(spec.target)
