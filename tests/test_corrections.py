"""Snapshot comparison, withdrawn batches, repaired rows, keyless loads and deletions by stream."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from snapkeep.operators.catalog import table_columns
from snapkeep.plans import column_jobs, corrections, keyless, load_jobs, merge_jobs
from snapkeep.sinks import keyed
from snapkeep.sources.folder import SnapshotFolder
from snapkeep.streaming import jobs as stream_jobs
from snapkeep.streaming import upserts


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_sync_finds_each_difference(spark):
    old = spark.range(200).selectExpr("id", "if(id % 3 = 0, NULL, 'x') AS name", "id AS qty")
    keyed.create_keyed_table(spark, old, "dw.synced", ["id"])
    before = keyed.table_info(spark, "dw.synced")
    assert corrections.sync_snapshot(spark, old, "dw.synced").count() == 0
    assert keyed.table_info(spark, "dw.synced") == before
    new = old.where("id <> 7").union(spark.createDataFrame([(500, "n", 1)], old.schema))
    new = new.selectExpr("id", "CASE WHEN id = 3 THEN '' WHEN id = 4 THEN NULL ELSE name END AS name", "if(id = 4, -1, qty) AS qty")
    found = corrections.sync_snapshot(spark, new, "dw.synced")
    assert sorted(map(tuple, found.collect())) == [
        (3, "changed", ["name"]), (4, "changed", ["name", "qty"]), (7, "deleted", []), (500, "inserted", []),
    ]
    assert rows(spark.table("dw.synced")) == rows(new)
    assert corrections.sync_snapshot(spark, new, "dw.synced").count() == 0


def test_repaired_orders_are_the_newest(spark, folder):
    repaired = corrections.repair_outdated_orders(spark, folder)
    assert repaired.where("NOT updatedat > replaced_updatedat").count() == 0
    snapshot, extracts, keys, _ = load_jobs.order_history(spark, folder)
    latest = snapshot.select(*keys, "updatedat").union(extracts.select(*keys, "updatedat")).groupBy(*keys).agg(F.max("updatedat").alias("latest"))
    table = spark.table("dw.orders")
    assert table.join(latest, keys).where("updatedat < latest").count() == 0
    stored = table.join(repaired.select(*keys), keys, "left_semi")
    assert rows(stored) == rows(repaired.drop("replaced_updatedat"))
    merged = load_jobs.merge_order_updates(spark, folder)
    assert merged.join(latest, keys).where("updatedat < latest").count() == len(rows(repaired))


def test_keyless_rows_are_all_kept(spark, folder, monkeypatch):
    monkeypatch.setattr(keyless, "COPIES_TOGETHER", 1)  # repeated rows take the way of very frequent ones
    loaded = keyless.load_event_log_keyed(spark, folder)
    plain = column_jobs.normalize_event_log(spark, folder)
    assert loaded.columns == ["row_id", "copy_no", *[c.lower() for c in plain.columns]]
    assert sorted(map(str, loaded.drop("row_id", "copy_no").toLocalIterator())) == sorted(map(str, plain.toDF(*loaded.columns[2:]).toLocalIterator()))
    source = spark.read.parquet(os.path.join(folder, "shop_event_log.parquet"))
    counts = loaded.groupBy("row_id").agg(F.count("*").alias("n"), F.max("copy_no").alias("last"), F.count_distinct("copy_no").alias("d"))
    assert counts.where("n <> last OR n <> d").count() == 0
    assert counts.count() == source.distinct().count()


def test_row_digest_tells_values_apart(spark):
    data = [(None, "a", b""), ("", "a", None), ("a", None, b""), ("a", "", b""), ("1:a", "", b"-"), ("", "1:a", b"-")]
    df = spark.createDataFrame(data, "x string, y string, z binary")
    assert df.select(keyless.row_digest(df)).distinct().count() == len(data)


def lines_by_merge(spark, folder):
    """The merged lines less those whose deciding change is a deletion."""
    updates = spark.read.parquet(os.path.join(folder, "shop_order_line_updates.parquet")).na.drop(subset=["order_id", "line_no"])
    changed = updates.select("order_id", "line_no").distinct()
    merged = merge_jobs.merge_order_line_updates(spark, folder)
    gone = merged.join(changed, ["order_id", "line_no"], "left_semi").where("is_deleted")
    return rows(merged.join(gone.select("order_id", "line_no"), ["order_id", "line_no"], "left_anti"))


def test_streamed_deletions(spark, folder):
    expected = lines_by_merge(spark, folder)
    assert rows(stream_jobs.stream_order_line_changes(spark, folder)) == expected


def test_late_changes_revive_nothing(spark, data_root, tmp_path):
    """Batches arrive latest first, with a restart after each."""
    folder = os.path.join(data_root, "sf0.001")
    expected = lines_by_merge(spark, folder)
    load_jobs.load_order_lines_snapshot(spark, folder)
    f = SnapshotFolder(spark, folder)
    spec, catalog, updates = f.spec(load_jobs.ORDER_LINES_SPEC), f.catalog(), f.table("shop_order_line_updates")
    for low, high in ((9, 12), (5, 8), (1, 4)):
        updates.where(F.col("batch_id").between(low, high)).write.mode("append").parquet(str(tmp_path / "arriving"))
        stream = spark.readStream.schema(updates.schema).parquet(str(tmp_path / "arriving"))
        feed = upserts.start_change_feed(
            spark, stream, table_columns(catalog, spec.source_table), spec.target, ["order_id", "line_no"], "is_deleted",
            spec.default_columns, str(tmp_path / "checkpoint"),
        )
        upserts.await_all(feed)
    assert rows(spark.table(spec.target)) == expected
