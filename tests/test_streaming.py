"""Streaming upserts: arrival order, micro-batch size and restarts do not change the result."""

import os

from pyspark.sql import functions as F

from snapkeep.operators.catalog import table_columns
from snapkeep.plans import jobs, load_jobs
from snapkeep.sources.folder import SnapshotFolder
from snapkeep.streaming.upserts import await_all, new_checkpoint, start_extract_upserts


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_updates_in_any_order_with_restart(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    f = SnapshotFolder(spark, sf)
    spec = f.spec(load_jobs.ORDER_EXTRACTS_SPEC)
    expected = rows(load_jobs.merge_order_updates(spark, sf))
    updates = f.table(spec.data_table)
    incoming = tmp_path / "incoming"
    # Later batches arrive first, split over several files; the last file
    # arrives only after the stream has stopped once.
    groups = [(9, 10, 11, 12), (5, 6, 7, 8), (1, 2, 3, 4)]

    def land(i):
        part = updates.where(F.col("batch_id").isin(*groups[i]) | (F.col("orderId").isNull() & F.lit(i == 0)))
        part.coalesce(1).write.parquet(str(incoming / f"part{i}"))

    land(0)
    land(1)
    load_jobs.build_orders(spark, sf)
    checkpoint = new_checkpoint(spark, "test_orders")
    catalog = f.catalog()

    def run():
        stream = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 1).parquet(str(incoming / "*"))
        await_all(
            start_extract_upserts(
                spark, stream, table_columns(catalog, spec.source_table), spec.target, jobs.spec_keys(spec, catalog),
                spec.order_columns, spec.default_columns, checkpoint,
            )
        )

    run()
    partial = rows(spark.table(spec.target))
    land(2)
    run()
    assert partial != expected
    assert rows(spark.table(spec.target)) == expected
    run()
    assert rows(spark.table(spec.target)) == expected
    quarantined = spark.table(f"{spec.target}_quarantine")
    assert quarantined.count() == updates.where(F.col("orderId").isNull()).count()


def test_stream_reads_every_file_of_a_table(spark, tmp_path):
    from snapkeep.streaming.jobs import table_stream

    spark.range(100).repartition(4).write.parquet(str(tmp_path / "numbers.parquet"))
    spark.range(7).write.parquet(str(tmp_path / "numbers_more.parquet"))
    query = table_stream(spark, str(tmp_path), "numbers").writeStream.format("memory").queryName("numbers").trigger(availableNow=True).start()
    await_all([query])
    assert spark.table("numbers").count() == 100


def test_rows_set_aside_stay_over_micro_batches(spark, tmp_path):
    from snapkeep.plans.jobs import save_quarantine
    from snapkeep.streaming.upserts import write_epoch

    # A batch load has set rows aside under the same name before.
    save_quarantine(spark, spark.range(3), "dw.aside")
    for epoch, n in ((0, 2), (1, 2), (2, 0), (3, 1), (3, 1)):
        write_epoch(spark.range(n), str(tmp_path), "dw.aside_quarantine", epoch)
    assert spark.table("dw.aside_quarantine").count() == 5


def test_member_stream_starts_anew(spark, data_root):
    from snapkeep.streaming.jobs import stream_member_docs

    load_jobs.load_members_snapshot(spark, os.path.join(data_root, "sf0.01"))
    sf = os.path.join(data_root, "sf0.001")
    expected = load_jobs.load_members_snapshot(spark, sf).count()
    load_jobs.load_members_snapshot(spark, os.path.join(data_root, "sf0.01"))
    assert stream_member_docs(spark, sf).count() == expected
