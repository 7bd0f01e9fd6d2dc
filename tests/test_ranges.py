"""Even ranges of values, with hot values and gaps."""

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapkeep.operators.ranges import Bin, even_integer_ranges, even_value_ranges, join_bins
from snapkeep.plans import scan_jobs


def check(ranges, values, n):
    """Ranges cover all values in order, and only a single value may hold more than two shares."""
    assert len(ranges) <= n
    assert sum(r.rows for r in ranges) == len(values)
    for r in ranges:
        assert r.rows == sum(r.first <= v <= r.last for v in values)
        assert r.rows <= 2 * len(values) / n or len({v for v in values if r.first <= v <= r.last}) == 1
    assert all(a.last < b.first for a, b in zip(ranges, ranges[1:]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-50, 50).map(lambda v: v**5), min_size=1, max_size=300), st.integers(1, 20))
def test_counted_integer_ranges(values, n):
    counts = lambda ranges: [sum(a <= v < b for v in values) for a, b in ranges]
    check(even_integer_ranges(counts, min(values), max(values), n), values, n)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 1000), max_size=60), st.integers(1, 20))
def test_joined_bins(rows, n):
    values = [i for i, count in enumerate(rows) for _ in range(count)]
    check(join_bins([Bin(i, i, count) for i, count in enumerate(rows)], n), values, n)


def test_value_ranges_with_hot_values(spark):
    values = ["hot"] * 400 + ["a"] * 90 + [f"k{i:04}" for i in range(700)] + ["Z", "z ", ""]
    df = spark.createDataFrame([(v,) for v in [*values, None, None]], "v string").repartition(7)
    ranges = even_value_ranges(df, "v", 16)
    check(ranges, values, 16)
    assert Bin("hot", "hot", 400) in ranges


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_report(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = scan_jobs.even_key_ranges(spark, root).collect()
    assert Counter(r["column_name"] for r in rows) == {"orderDate": 17, "totalAmount": 17, "sku": 17}
    for column, table in (("orderDate", "shop_orders"), ("totalAmount", "shop_orders"), ("sku", "shop_order_lines")):
        data = spark.read.parquet(os.path.join(root, f"{table}.parquet")).select(column)
        own = {r["range_no"]: r for r in rows if r["column_name"] == column}
        assert sum(r["rows"] for r in own.values()) == data.count()
        assert own[0]["rows"] == data.where(f"{column} IS NULL").count()
        assert all(r["rows"] <= data.na.drop().count() / 8 or r["first_value"] == r["last_value"] for i, r in own.items() if i)
