"""One deterministic row per key, independent of input order and partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from snapkeep.operators.dedup import duplicate_key_report, latest_per_key, repeated_rows

ROW = st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"])))


def brute_force(rows):
    best = {}
    for k, t, v in rows:
        key = ((t is not None, t), (v is not None, v))
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, t, v))
    return sorted(r for _, r in best.values())


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, max_size=30), st.integers(1, 5))
def test_winner_matches_brute_force(spark, rows, parts):
    shuffled = rows[:]
    random.Random(parts).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k int, t int, v string").repartition(parts)
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert got == brute_force(rows)


def test_duplicate_key_report(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (1, 2, "b"), (1, 3, "c"), (None, 4, "x"), (None, 4, "x")],
        "b int, k int, v string",
    )
    got = sorted(tuple(r) for r in duplicate_key_report(df, ["b", "k"]).collect())
    assert got == [(1, 1, 2, 1), (1, 2, 2, 2)]


def test_repeated_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "X")], "a int, b string")
    assert [tuple(r) for r in repeated_rows(df).collect()] == [(1, None, 2)]
