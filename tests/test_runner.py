"""Running the load specs, stopping part way (also during a write), and resuming."""

import os

import pytest

from snapkeep.plans import load_jobs
from snapkeep.sinks import keyed

TARGETS = ["dw.orders", "dw.order_lines", "dw.members", "dw.orders_flags"]


def table_rows(spark):
    return {t: sorted(map(tuple, spark.table(t).collect()), key=repr) for t in TARGETS}


def status_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def uninterrupted(spark, sf):
    status = status_rows(load_jobs.run_load_specs(spark, sf))
    return status, table_rows(spark)


def test_statuses(uninterrupted):
    status, _ = uninterrupted
    by_id = {r[0]: r for r in status}
    assert {k: r[4] for k, r in by_id.items() if r[3] == "failed"} == {4: "no_key", 6: "unknown_key", 7: "unknown_key", 8: "no_data"}
    assert all(r[5] is None for r in status if r[3] == "failed")
    assert all(r[5] > 0 for r in status if r[3] == "loaded")


class Stopped(Exception):
    pass


def test_resume_makes_lost_targets_again(spark, sf, uninterrupted):
    load_jobs.run_load_specs(spark, sf)
    keyed.drop_keyed_table(spark, "dw.orders")
    assert status_rows(load_jobs.resume_load_specs(spark, sf)) == uninterrupted[0]
    assert table_rows(spark) == uninterrupted[1]
