"""Keyed tables: create, upsert and replace semantics, publishing, and layout."""

import os
import re
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapkeep.sinks import keyed

SCHEMA = "id bigint, name string, qty int"
START = [(1, "a", 10), (2, "b", 20)]


@pytest.fixture()
def table(spark):
    name = f"kt.t{uuid.uuid4().hex[:8]}"
    keyed.create_keyed_table(spark, spark.createDataFrame(START, SCHEMA), name, ["id"])
    return name


def rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def test_create_reads_back(spark, table):
    assert rows(spark, table) == START
    info = keyed.table_info(spark, table)
    assert info.keys == ("id",) and info.buckets == 15


def test_create_keeps_existing_unless_override(spark, table):
    keyed.create_keyed_table(spark, spark.createDataFrame([(9, "z", 9)], SCHEMA), table, ["id"], override=False)
    assert rows(spark, table) == START
    keyed.create_keyed_table(spark, spark.createDataFrame([(9, "z", 9)], SCHEMA), table, ["id"], override=True)
    assert rows(spark, table) == [(9, "z", 9)]


def test_merge_inserts_and_overwrites(spark, table):
    batch = spark.createDataFrame([(2, "B", 21), (3, "c", 30)], SCHEMA)
    keyed.upsert(spark, batch, table)
    expected = [(1, "a", 10), (2, "B", 21), (3, "c", 30)]
    assert rows(spark, table) == expected
    keyed.upsert(spark, batch, table)
    assert rows(spark, table) == expected


def test_null_value_overwrites(spark, table):
    keyed.upsert(spark, spark.createDataFrame([(2, None, 21)], SCHEMA), table)
    assert rows(spark, table) == [(1, "a", 10), (2, None, 21)]


def test_omitted_column_keeps_value(spark, table):
    keyed.upsert(spark, spark.createDataFrame([(2, 22), (3, 33)], "id bigint, qty int"), table)
    assert rows(spark, table) == [(1, "a", 10), (2, "b", 22), (3, None, 33)]


def test_ordered_duplicates(spark, table):
    keyed.upsert(spark, spark.createDataFrame([(2, "z", 1), (2, "y", 2)], SCHEMA), table, order_columns=["qty"])
    assert rows(spark, table) == [(1, "a", 10), (2, "y", 2)]


def test_empty_batch(spark, table):
    keyed.upsert(spark, spark.createDataFrame([], SCHEMA), table)
    assert rows(spark, table) == START


def test_unknown_column_is_an_error(spark, table):
    with pytest.raises(ValueError):
        keyed.upsert(spark, spark.createDataFrame([(2, "b", 1, "x")], SCHEMA + ", extra string"), table)
    assert rows(spark, table) == START


def test_null_key_fails_and_leaves_table(spark, table):
    before = keyed.table_info(spark, table).physical
    with pytest.raises(Exception):
        keyed.upsert(spark, spark.createDataFrame([(None, "x", 1)], SCHEMA), table)
    assert rows(spark, table) == START
    assert keyed.table_info(spark, table).physical == before
    with pytest.raises(Exception):
        keyed.publish(spark, keyed.prepare_keyed(spark.createDataFrame([(None, "x", 1)], SCHEMA), ["id"]), table, ["id"])
    assert rows(spark, table) == START


def test_replace(spark, table):
    keyed.publish(spark, spark.createDataFrame([(3, "c", 30)], SCHEMA), table, ["id"])
    assert rows(spark, table) == [(3, "c", 30)]
    keyed.publish(spark, spark.createDataFrame([], SCHEMA), table, ["id"])
    assert rows(spark, table) == []
    assert spark.table(table).columns == ["id", "name", "qty"]


def files(spark, name):
    """The files of each bucket of the current version."""
    found = {}
    for file in spark.table(keyed.table_info(spark, name).physical).inputFiles():
        found.setdefault(int(re.search(r"__bucket=(\d+)/", file).group(1)), set()).add(file)
    return found


def test_upsert_rewrites_only_the_buckets_of_its_keys(spark, table):
    keyed.upsert(spark, spark.range(100).selectExpr("id", "'x' name", "cast(id AS int) qty"), table)
    before = files(spark, table)
    bucket = spark.range(100).select("id", keyed.bucket_of(["id"], 15).alias("b")).where("b = 4")
    keyed.upsert(spark, bucket.selectExpr("id", "'y' name", "0 qty"), table)
    after = files(spark, table)
    assert {b for b in before if before[b] != after[b]} == {4}
    assert spark.table(table).where("name = 'y'").count() == bucket.count()
    assert spark.table(table).count() == 100


def test_batch_without_rows_writes_nothing(spark, table):
    version = keyed.table_info(spark, table)
    assert keyed.upsert(spark, spark.createDataFrame([], SCHEMA), table) == version


def test_deletions(spark, table):
    changes = spark.createDataFrame([(1, None, None, True), (3, "c", 30, False), (4, "d", 40, None), (9, "z", 0, True)], SCHEMA + ", gone boolean")
    keyed.upsert(spark, changes, table, deduplicate=False, deleted="gone")
    assert rows(spark, table) == [(2, "b", 20), (3, "c", 30), (4, "d", 40)]
    keyed.upsert(spark, changes.selectExpr("id", "name", "qty", "true gone"), table, deduplicate=False, deleted="gone")
    keyed.upsert(spark, spark.createDataFrame([(2, True)], "id bigint, gone boolean"), table, deduplicate=False, deleted="gone")
    assert rows(spark, table) == []


def test_read_opened_before_later_writes_can_be_finished(spark, table):
    opened = spark.table(table)
    keyed.upsert(spark, spark.createDataFrame([(1, "A", 11)], SCHEMA), table)
    keyed.publish(spark, spark.createDataFrame([(5, "e", 5)], SCHEMA), table, ["id"])
    assert sorted(map(tuple, opened.collect())) == START
    assert [v["current"] for v in keyed.versions(spark, table)] == [False, False, True]


def test_versions_expire_with_the_files_that_only_they_use(spark, table):
    first = files(spark, table)
    keyed.upsert(spark, spark.createDataFrame([(1, "A", 11)], SCHEMA), table)
    assert keyed.expire_versions(spark, table, keep_seconds=0) == []
    assert len(keyed.versions(spark, table)) == 1
    assert rows(spark, table) == [(1, "A", 11), (2, "b", 20)]  # row 2 is still in the first version's files
    kept = set().union(*first.values()) & set().union(*files(spark, table).values())
    assert len(kept) == 1
    keyed.publish(spark, spark.createDataFrame(START, SCHEMA), table, ["id"])
    assert keyed.expire_versions(spark, table, keep_seconds=0) == []
    assert not any(os.path.exists(file.removeprefix("file://")) for file in kept)


def test_stopped_write_leaves_nothing_behind(spark, table):
    def tables():
        return {r["tableName"] for r in spark.sql("SHOW TABLES IN kt").collect()}

    before = tables()
    broken = spark.range(100).selectExpr("id", "'x' name", "cast(if(id = 99, raise_error('stop'), 1) AS int) qty")
    for write in (keyed.upsert, lambda *args: keyed.publish(*args, ["id"])):
        with pytest.raises(Exception, match="stop"):
            write(spark, broken, table)
    assert tables() == before
    assert rows(spark, table) == START


def test_files_of_other_processes_are_listed_not_removed(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "_written", set())  # as in a new process
    keyed.publish(spark, spark.createDataFrame(START, SCHEMA), table, ["id"])
    (left,) = keyed.expire_versions(spark, table, keep_seconds=0)
    assert sorted(map(tuple, spark.table(left).drop(keyed.BUCKET).collect())) == START


@pytest.mark.parametrize("most", [1000, 2])
def test_lookup_reads_only_the_buckets_of_its_keys(spark, table, most, monkeypatch):
    monkeypatch.setattr(keyed, "LOOKUP_KEYS", most)
    keyed.publish(spark, spark.range(5000).selectExpr("id", "'x' name", "cast(id AS int) qty"), table, ["id"])
    wanted = spark.createDataFrame([(i,) for i in (7, 8, 7, 4999, 6000, None)], "id int")
    found = keyed.lookup(spark, table, wanted)
    assert sorted(r["id"] for r in found.collect()) == [7, 8, 4999]
    plan = found._jdf.queryExecution().executedPlan().toString()
    buckets = {r[0] for r in wanted.na.drop().selectExpr("cast(id AS bigint) id").select(keyed.bucket_of(["id"], 15)).collect()}
    pruned = re.search(r"PartitionFilters: \[__bucket#\d+ IN \(([\d,]+)\)", plan).group(1)
    assert set(map(int, pruned.split(","))) == buckets


def test_lookup_on_a_composite_key(spark):
    rows_ = spark.range(300).selectExpr("id DIV 3 AS a", "cast(id % 3 AS int) AS b", "id AS v")
    keyed.create_keyed_table(spark, rows_, "kt.pairs", ["a", "b"], override=True)
    wanted = spark.createDataFrame([(1, 2), (5, 0), (5, 9)], "a bigint, b int")
    assert sorted(r["v"] for r in keyed.lookup(spark, "kt.pairs", wanted).collect()) == [5, 15]


def test_upsert_does_not_shuffle_stored_side(spark, table):
    info = keyed.table_info(spark, table)
    batch = spark.createDataFrame([(2, "B", 21)], SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merged = keyed.upsert_rows(spark, batch, info, deduplicate=False)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "FullOuter" in plan
    assert plan.count("Exchange") == 1
    assert "hashpartitioning(id#" in plan and ", 15)" in plan


def test_layout_matches_written_buckets(spark, table):
    keyed.upsert(spark, spark.createDataFrame([(i, f"n{i}", i) for i in range(3, 200)], SCHEMA), table)
    layout = keyed.table_layout(spark, table).collect()
    assert [r["bucket"] for r in layout] == list(range(15))
    assert sum(r["rows"] for r in layout) == spark.table(table).count()
    info = keyed.table_info(spark, table)
    files = spark.table(info.physical).select("id", F.input_file_name().alias("f")).collect()
    by_file = {}
    for r in files:
        by_file.setdefault(int(re.search(r"_(\d{5})\.", r["f"]).group(1)), set()).add(r["id"])
    counted = {r["bucket"]: r["rows"] for r in layout if r["rows"]}
    assert {b: len(ids) for b, ids in by_file.items()} == counted


BATCH_ROW = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.one_of(st.none(), st.integers(0, 3)))


@settings(max_examples=6, deadline=None)
@given(st.lists(BATCH_ROW, max_size=12), st.integers(1, 4))
def test_upsert_properties(spark, batch_rows, parts):
    name = f"kt.p{uuid.uuid4().hex[:8]}"
    keyed.create_keyed_table(spark, spark.createDataFrame(START, SCHEMA), name, ["id"])
    batch = spark.createDataFrame(batch_rows, SCHEMA).repartition(parts)
    keyed.upsert(spark, batch, name, order_columns=["qty"])
    once = rows(spark, name)
    keyed.upsert(spark, spark.createDataFrame(list(reversed(batch_rows)), SCHEMA).coalesce(1), name, order_columns=["qty"])
    assert rows(spark, name) == once
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))
    assert set(ids) == {1, 2} | {r[0] for r in batch_rows}


def test_upsert_leaves_the_stored_table_unshuffled(spark, tmp_path):
    """With Spark's default of 200 shuffle partitions and a batch read from files, as in production."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(5000).selectExpr("id AS order_id", "id % 7 AS qty").repartition(20)
        info = keyed.create_keyed_table(spark, rows, "dw.unshuffled", ["order_id"], override=True)
        assert len(spark.table(info.physical).inputFiles()) <= info.buckets
        rows.where("order_id % 10 = 0").withColumn("qty", F.lit(9).cast("long")).write.parquet(str(tmp_path / "batch"))
        merged = keyed.upsert_rows(spark, spark.read.parquet(str(tmp_path / "batch")), info, ["qty"])
        plan = merged._jdf.queryExecution().executedPlan().toString()
        stored = plan[:plan.index("Bucketed: true")].rsplit("SortMergeJoin", 1)[1]
        assert "Exchange" not in stored
        again = keyed.upsert(spark, spark.read.parquet(str(tmp_path / "batch")), "dw.unshuffled", ["qty"])
        assert len(spark.table(again.physical).inputFiles()) <= info.buckets
        assert spark.table("dw.unshuffled").where("qty = 9").count() == 500
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
