"""Merges of extracts against a replay in DuckDB."""

import os

import duckdb
import pytest

from snapkeep.plans import load_jobs, merge_jobs

MERGED_LINES_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY batch_id DESC, extracted_at DESC, sku DESC NULLS LAST,
        item_name DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST, line_amount DESC NULLS LAST,
        tax_rate DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS place
    FROM updates WHERE order_id IS NOT NULL AND line_no IS NOT NULL
), winners AS (SELECT * EXCLUDE (batch_id, extracted_at, place) FROM ranked WHERE place = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM lines ANTI JOIN winners USING (order_id, line_no)
"""


@pytest.fixture(scope="module")
def db(sf001):
    con = duckdb.connect()
    for view, name in (("updates", "shop_order_line_updates"), ("lines", "shop_order_lines"), ("orders", "shop_orders"), ("order_updates", "shop_order_updates")):
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM '{os.path.join(sf001, name)}.parquet'")
    con.execute(f"CREATE TABLE merged AS {MERGED_LINES_SQL}")
    return con


def test_order_lines_merge_on_composite_key(spark, sf001, db):
    merged = merge_jobs.merge_order_line_updates(spark, sf001)
    columns = "order_id, line_no, sku, qty, unit_price, is_deleted"
    got = sorted(map(tuple, merged.selectExpr("order_id", "line_no", "sku", "coalesce(qty, 0)", "unit_price", "is_deleted").collect()))
    want = sorted(db.sql(f"SELECT {columns.replace('qty', 'coalesce(qty, 0)').replace('unit_price', 'unit_price::double')} FROM merged").fetchall())
    assert got == want
    assert spark.table("dw.order_lines_quarantine").count() == db.sql("SELECT count(*) FROM updates WHERE order_id IS NULL OR line_no IS NULL").fetchall()[0][0]


def test_missing_orders(spark, sf001, db):
    want = db.sql("""
        SELECT order_id, count(*), count_if(is_deleted) FROM merged
        WHERE order_id NOT IN (SELECT orderId FROM orders UNION ALL SELECT orderId FROM order_updates WHERE orderId IS NOT NULL) GROUP BY 1
    """).fetchall()
    got = merge_jobs.missing_order_report(spark, sf001).select("order_id", "lines", "deleted_lines").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_progress_per_batch(spark, sf001):
    merged = merge_jobs.merge_order_updates_with_progress(spark, sf001)
    assert spark.table("dw.merge_log").where("status = 'applied'").select("batch_id").distinct().count() == 12
    assert merged.count() == load_jobs.merge_order_updates(spark, sf001).count()
