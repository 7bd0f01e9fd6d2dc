"""Range-split, serial and query reads of a snapshot source."""

import datetime
import logging
import os
from decimal import Decimal
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapkeep.sources.relational import (
    JdbcSource,
    SnapshotSource,
    even_cuts,
    even_range_scan,
    key_range_scan,
    query_scan,
    range_predicates,
    range_scan,
    table_scan,
)


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture()
def src(spark, tmp_path):
    root = str(tmp_path)
    write(spark, root, "db_ids", [(i, f"c{i}", i * 10) for i in range(1, 101)], "id bigint, code string, v int")
    write(spark, root, "db_sparse", [(-50, "a", 1), (None, "n", 2), (3, "b", 3), (10**12, "z", 4), (10**12 + 1, "y", 5)], "id bigint, code string, v int")
    write(spark, root, "db_one", [(7, "o", 1)], "id bigint, code string, v int")
    write(spark, root, "db_empty", [], "id bigint, code string, v int")
    return SnapshotSource(spark, root)


def same_rows(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_four_ranges(src):
    df = range_scan(src, "db.ids", "id", 4)
    assert df.rdd.getNumPartitions() == 4
    assert same_rows(df, src.read("db.ids"))


def test_sparse_negative_and_null_ids(src):
    for n in (1, 2, 3, 16):
        assert same_rows(range_scan(src, "db.sparse", "id", n), src.read("db.sparse"))


def test_one_row(src):
    df = range_scan(src, "db.one", "id", 16)
    assert df.rdd.getNumPartitions() == 16
    assert df.count() == 1


def test_fallbacks_warn(src, caplog):
    with caplog.at_level(logging.WARNING):
        for table, column in (("db.empty", "id"), ("db.ids", "code"), ("db.ids", None)):
            caplog.clear()
            df = range_scan(src, table, column, 4)
            assert df.rdd.getNumPartitions() == 1
            assert same_rows(df, src.read(table))
            assert caplog.records, (table, column)


def test_key_range_scan_without_key(src, caplog):
    with caplog.at_level(logging.WARNING):
        df = key_range_scan(src, "db.ids", [], 16)
    assert df.rdd.getNumPartitions() == 1 and caplog.records


def test_missing_table(src):
    with pytest.raises(Exception):
        range_scan(src, "db.nothing", "id", 4)


def test_serial_scan_is_one_scan(src):
    df = table_scan(src, "db.ids")
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert same_rows(df, src.read("db.ids"))


def test_query_scan_pushes_filter(src):
    df = query_scan(src, "SELECT id, v FROM {t} WHERE code = 'c5'", t="db.ids")
    assert [tuple(r) for r in df.collect()] == [(5, 50)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(code), EqualTo(code,c5)]" in plan


@settings(max_examples=200, deadline=None)
@given(st.integers(-10**15, 10**15), st.integers(0, 10**6), st.integers(1, 40))
def test_ranges_cover_bounds_without_overlap(lo, span, n):
    hi = lo + span
    preds = range_predicates("id", lo, hi, min(n, span + 1))
    assert preds[0][0] is None and preds[-1][1] is None
    for (_, upper), (lower, _) in zip(preds, preds[1:]):
        assert upper == lower
    cuts = [p[0] for p in preds[1:]]
    assert cuts == sorted(cuts)


def test_range_numbers_at_boundaries(spark):
    from pyspark.sql import functions as F

    from snapkeep.operators.profile import range_number

    lo, hi, n = 17, 3_000_019_054, 16
    width = hi - lo + 1
    values = [lo, hi, hi - 1, lo + 1] + [lo + -((-i * width) // n) + d for i in range(1, n) for d in (-1, 0)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r["v"]: r["r"] for r in df.select("v", range_number(F.col("v"), lo, hi, n).alias("r")).collect()}
    assert got == {v: (n * (v - lo)) // width for v in values}


@settings(max_examples=10, deadline=None)
@given(st.integers(-60, 40), st.integers(0, 120), st.integers(1, 9))
def test_jdbc_predicates_cover_every_row_once(spark, lo, span, n):
    from snapkeep.sources.relational import _sql_range

    hi = lo + span
    rows = [(i,) for i in range(lo - 5, hi + 6)] + [(None,)]
    df = spark.createDataFrame(rows, "id bigint")
    parts = [df.where(_sql_range("id", a, b)) for a, b in range_predicates("id", lo, hi, min(n, span + 1))]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    assert sorted(union.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_jdbc_identifiers_are_quoted(spark):
    from snapkeep.sources.relational import JdbcSource

    mysql = JdbcSource(spark, "jdbc:mysql://db.invalid:3306/shop")
    assert mysql.ident("shop.order`s") == "`shop`.`order``s`"
    other = JdbcSource(spark, "jdbc:postgresql://db.invalid/shop")
    assert other.ident("shop.orders") == '"shop"."orders"'


class StandIn(JdbcSource):
    """Answers the queries of a database source from a snapshot folder, as no database is started for a test."""

    def __init__(self, spark, root):
        super().__init__(spark, "jdbc:mysql://db.invalid/shop")
        self.snapshot = SnapshotSource(spark, root)

    def read(self, table):
        return self.snapshot.read(table)

    def query(self, sql, **tables):
        return self.snapshot.query(sql, **tables)

    def read_where(self, table, predicates):
        self.parts = [self.read(table).where(p) for p in predicates]
        return reduce(lambda a, b: a.unionAll(b), self.parts)


def test_even_ranges_of_sparse_order_ids(spark, sf001):
    source = StandIn(spark, sf001)
    total = source.read("shop.orders").count()
    assert same_rows(even_range_scan(source, "shop.orders", "orderId", 16), source.read("shop.orders"))
    assert 8 < len(source.parts) <= 16
    assert max(p.count() for p in source.parts) <= 2 * total / 16
    range_scan(source, "shop.orders", "orderId", 16)  # ranges of equal width
    assert max(p.count() for p in source.parts) > 2 * total / 16


KEYS = {
    "code string": [None, "", "a", "A", "it's", "back\\slash", "b", "é", "b ", *[f"k{i}" for i in range(40)]],
    "day date": [None, datetime.date(1969, 12, 31), *[datetime.date(2024, 1, 1) + datetime.timedelta(i % 9) for i in range(50)]],
    "price decimal(12,2)": [None, Decimal("-1.50"), *[Decimal(i * i) for i in range(30)]],
    "id bigint": [None, -5, 10**15, *range(30)],
    "at timestamp": [None, datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)],
}


@pytest.mark.parametrize("column", KEYS)
def test_even_ranges_read_every_row_once(spark, tmp_path, column):
    write(spark, str(tmp_path), "db_keys", [(v, i) for i, v in enumerate(KEYS[column])], f"{column}, n int")
    name = column.split()[0]
    for source in (StandIn(spark, str(tmp_path)), SnapshotSource(spark, str(tmp_path))):
        assert same_rows(even_range_scan(source, "db.keys", name, 5), source.read("db.keys"))
        assert name == "at" or 2 <= len(even_cuts(source, "db.keys", name, 5)) <= 4


def test_even_ranges_of_an_empty_table(src):
    assert even_range_scan(src, "db.empty", "id", 4).count() == even_range_scan(src, "db.empty", "code", 4).count() == 0
