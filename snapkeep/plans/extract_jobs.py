"""Checks on raw extracts and keyless tables before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators.dedup import duplicate_key_report as duplicate_key_report_op
from snapkeep.operators.dedup import latest_per_key, repeated_rows
from snapkeep.sources.folder import SnapshotFolder

UPDATES = "shop_order_updates"


def batch_key_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each extract batch reduced to one deterministic row per orderId, values unconverted."""
    updates = SnapshotFolder(spark, folder).table(UPDATES)
    return latest_per_key(updates.where(F.col("orderId").isNotNull()), ["batch_id", "orderId"], ["updatedAt"])


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated within one extract batch: copies, and distinct versions among them."""
    return duplicate_key_report_op(SnapshotFolder(spark, folder).table(UPDATES), ["batch_id", "orderId"])


def null_key_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows whose key orderId is NULL, which no keyed table accepts."""
    return SnapshotFolder(spark, folder).table(UPDATES).where(F.col("orderId").isNull())


def keyless_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the keyless shop.event_log occurring more than once, with their count."""
    return repeated_rows(SnapshotFolder(spark, folder).table("shop_event_log"))


# DuckDB SQL for the extract checks.
NULL_KEY_ROWS_SQL = "SELECT * FROM shop_order_updates WHERE orderId IS NULL"

REPEATED_EVENT_ROWS_SQL = "SELECT *, count(*) AS copies FROM shop_event_log GROUP BY ALL HAVING count(*) > 1"

REPEATED_BATCH_KEYS_SQL = """
SELECT batch_id, orderId, count(*) AS copies, count(DISTINCT u) AS versions
FROM shop_order_updates u WHERE orderId IS NOT NULL
GROUP BY batch_id, orderId HAVING count(*) > 1
"""

BATCH_WINNERS_SQL = """
SELECT * FROM shop_order_updates WHERE orderId IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY batch_id, orderId
  ORDER BY updatedAt DESC NULLS LAST, extracted_at DESC NULLS LAST, shopId DESC NULLS LAST,
           customerId DESC NULLS LAST, orderStatus DESC NULLS LAST, isGift DESC NULLS LAST, priority DESC NULLS LAST,
           totalAmount DESC NULLS LAST, discountRate DESC NULLS LAST, currency DESC NULLS LAST, orderDate DESC NULLS LAST,
           createdAt DESC NULLS LAST, pickupTime DESC NULLS LAST, modelYear DESC NULLS LAST, flagBits DESC NULLS LAST,
           receiptBlob DESC NULLS LAST, remark DESC NULLS LAST, extJson DESC NULLS LAST, pointsUnsigned DESC NULLS LAST) = 1
"""
