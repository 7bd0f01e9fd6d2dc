"""Member exports and order versions against a replay in plain Python and against the merged tables."""

import json
import os
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from snapkeep.plans import live, load_jobs, member_jobs
from snapkeep.sinks import keyed
from snapkeep.sources.folder import SnapshotFolder
from snapkeep.sources.relational import SnapshotSource


def document(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) and value.get("_id") else None


def plain(value):
    """Without null fields, which count as missing ones."""
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items() if v is not None}
    return [plain(v) for v in value] if isinstance(value, list) else value


def updated(doc):
    return (doc.get("updatedAt") or {}).get("$date") or ""


@pytest.fixture(scope="module")
def replay(sf001):
    """Per export its counts, and the documents that are stored at the end."""
    read = lambda name, columns: duckdb.sql(f"SELECT {columns} FROM '{os.path.join(sf001, name)}.parquet'").fetchall()
    lines = read("crm_member_docs", "0, doc") + read("crm_member_updates", "export_id, doc")
    stored, counts = {}, []
    for export in sorted({e for e, _ in lines}):
        own = [line for e, line in lines if e == export]
        docs = [(updated(d), line, d) for line in own if (d := document(line))]
        winners = {d["_id"]["$oid"]: plain(d) for _, _, d in sorted(docs, key=lambda x: x[:2])}
        new = sum(i not in stored for i in winners)
        same = sum(stored.get(i) == d for i, d in winners.items())
        counts.append((export, len(own), len(own) - len(docs), len(winners), new, len(winners) - new - same, same))
        stored |= winners
    return counts[1:], stored


def test_changes_per_export(spark, sf001, replay):
    assert sorted(map(tuple, member_jobs.member_change_summary(spark, sf001).collect())) == replay[0]


def test_merged_members(spark, sf001, replay):
    before = load_jobs.load_members_snapshot(spark, sf001).schema
    merged = member_jobs.merge_member_updates(spark, sf001)
    assert merged.schema == before
    found = {r["_id"]: (r["name"], r["level"], r["memberno"]) for r in merged.collect()}
    number = lambda d: int(d["memberNo"]["$numberLong"]) if "memberNo" in d else None
    level = lambda d: str(d["level"]) if "level" in d else None
    assert found == {i: (d.get("name"), level(d), number(d)) for i, d in replay[1].items()}
    bad = {r[0]: r[1] for r in spark.table("dw.members_quarantine").groupBy("export_id").count().collect()}
    assert {e: n for e, n in bad.items() if e} == {c[0]: c[2] for c in replay[0] if c[2]}


def test_order_versions(spark, sf001):
    versions = load_jobs.order_version_history(spark, sf001).persist()
    columns = load_jobs.ORDER_COLUMNS
    for rows, table in (("from_batch = 0", load_jobs.load_orders_snapshot), ("to_batch IS NULL", load_jobs.merge_order_updates)):
        have, want = versions.where(rows).select(columns), table(spark, sf001).select(columns)
        assert have.count() == want.count() and have.exceptAll(want).isEmpty()
    after = versions.select("orderid", (F.col("version") - 1).alias("version"), F.col("from_batch").alias("next"))
    joined = versions.join(after, ["orderid", "version"], "left")
    assert joined.where("NOT to_batch <=> next OR to_batch <= from_batch").isEmpty()
    versions.unpersist()


def test_database_of_the_spec(spark, sf001, monkeypatch):
    folder, opened = SnapshotFolder(spark, sf001), []

    class Database(SnapshotSource):
        """Stands in for the database, which tests can't reach."""

        needs_split = True

        def __init__(self, spark, url, properties):
            opened.append((url, properties))
            super().__init__(spark, sf001)

    monkeypatch.setattr(live, "JdbcSource", Database)
    monkeypatch.setattr(live, "read_catalog", lambda source, databases: folder.catalog())
    spec = folder.spec(load_jobs.ORDERS_SNAPSHOT_SPEC)
    loaded = spark.table(live.load_from_database(spark, spec, {"user": "reader"}).name)
    assert opened == [(spec.source_url, {"user": "reader"})]
    assert loaded.count() == folder.table("shop_orders").count()
    with pytest.raises(ValueError):
        live.load_from_database(spark, folder.spec(load_jobs.MEMBERS_SPEC))


def test_changes_are_merged_in_one_write(spark, sf001):
    folder = SnapshotFolder(spark, sf001)
    spec = replace(folder.spec(load_jobs.ORDERS_SNAPSHOT_SPEC), target_table="dw.orders_one_write")
    source = folder.source()
    changed = source.read("shop.orders").agg(F.min("orderId")).first()[0]

    class Remarks:
        """Made up: one order gets another remark twice, and then the first one again."""

        seen = iter(["a", "b", "a", "a", None])

        def position(self):
            return 0

        def since(self, table, position):
            return source.read(table).where(F.col("orderId") == changed).withColumn("remark", F.lit(next(self.seen)))

    changes = Remarks()
    info = live.load_while_changing(spark, spec, source, changes, folder.catalog())
    loaded, plain = spark.table(info.name), load_jobs.load_orders_snapshot(spark, sf001)
    assert [r["remark"] for r in loaded.where(F.col("orderid") == changed).collect()] == ["a"]
    assert loaded.count() == plain.count() and loaded.subtract(plain.select(*loaded.columns)).count() == 1
    assert next(changes.seen) is None
    assert [len(v["parts"]) for v in keyed.versions(spark, info.name)] == [1]
