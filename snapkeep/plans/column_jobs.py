"""Normalization and column jobs over the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapkeep.functions.convert import object_id_to_text as strip_object_id
from snapkeep.operators.catalog import table_columns
from snapkeep.operators.columns import (
    DefaultColumn,
    add_default_column as add_default_column_op,
    add_default_columns as add_default_columns_op,
    lowercase_columns as lowercase_columns_op,
    require_keys as require_keys_op,
    set_nullability as set_nullability_op,
)
from snapkeep.operators.normalize import normalize_documents as normalize_documents_op
from snapkeep.operators.normalize import normalize_relational as normalize_relational_op
from snapkeep.sources import documents as docsrc
from snapkeep.sources.collections import MEMBER_DOCUMENT
from snapkeep.sources.folder import SnapshotFolder

MEMBER_EXPORT = "crm_member_docs"


def normalize_relational(spark: SparkSession, folder: str) -> DataFrame:
    """shop.orders converted to warehouse types by the catalog, matched by name."""
    f = SnapshotFolder(spark, folder)
    return normalize_relational_op(f.table("shop_orders"), table_columns(f.catalog(), "shop.orders"))


def normalize_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The keyless shop.event_log converted by the catalog (declared types matched ignoring case)."""
    f = SnapshotFolder(spark, folder)
    return normalize_relational_op(f.table("shop_event_log"), table_columns(f.catalog(), "shop.event_log"))


def normalize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every member document flattened to text columns; ``_id`` rendered as an object."""
    lines = SnapshotFolder(spark, folder).table(MEMBER_EXPORT)
    return normalize_documents_op(docsrc.document_scan(lines, declared=MEMBER_DOCUMENT))


# The two fields of a member document the id job reads.
_ID_FIELDS = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("memberNo", T.StructType([T.StructField("$numberLong", T.StringType())])),
    ]
)


def object_id_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ObjectId as bare hex (brackets of its rendering removed), and memberNo."""
    lines = SnapshotFolder(spark, folder).table(MEMBER_EXPORT)
    docs = normalize_documents_op(docsrc.parse_documents(docsrc.document_lines(lines), _ID_FIELDS))
    return docs.select(strip_object_id(docs["_id"], T.StringType()).alias("_id"), "memberNo")


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """shop.event_log with lower-cased column names."""
    return lowercase_columns_op(SnapshotFolder(spark, folder).table("shop_event_log"))


def add_default_column(spark: SparkSession, folder: str) -> DataFrame:
    """shop.orders with remark replaced in place by the constant 'redacted'."""
    orders = SnapshotFolder(spark, folder).table("shop_orders")
    return add_default_column_op(orders, DefaultColumn("remark", "string", "redacted", True))


def add_default_columns(spark: SparkSession, folder: str) -> DataFrame:
    """shop.order_lines with typed constant columns appended; a repeated name's later entry wins."""
    lines = SnapshotFolder(spark, folder).table("shop_order_lines")
    return add_default_columns_op(
        lines,
        [
            DefaultColumn("etl_version", "bigint", "7", False),
            DefaultColumn("loaded_at", "timestamp", None, True),
            DefaultColumn("source", "string", "crm", False),
            DefaultColumn("source", "string", "crm-export", False),
        ],
    )


def set_nullability(spark: SparkSession, folder: str) -> DataFrame:
    """shop.order_lines with sku marked non-nullable; a NULL sku fails the job."""
    return set_nullability_op(SnapshotFolder(spark, folder).table("shop_order_lines"), "sku", False)


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """shop.orders with its key orderId validated and marked non-nullable."""
    return require_keys_op(SnapshotFolder(spark, folder).table("shop_orders"), ["orderId"])


# DuckDB SQL for the column jobs.
EVENT_LOG_LOWER_SQL = """
SELECT LOG_TIME AS log_time, LEVEL AS level, HOST AS host, MESSAGE AS message, PAYLOAD AS payload, ORDER_REF AS order_ref
FROM shop_event_log
"""

ORDERS_REDACTED_REMARK_SQL = "SELECT * REPLACE ('redacted' AS remark) FROM shop_orders"

ORDER_LINES_WITH_DEFAULTS_SQL = """
SELECT *, CAST(7 AS BIGINT) AS etl_version, CAST(NULL AS TIMESTAMPTZ) AS loaded_at, 'crm-export' AS source
FROM shop_order_lines
"""

ORDER_LINES_SQL = "SELECT * FROM shop_order_lines"

ORDERS_SQL = "SELECT * FROM shop_orders"

# shop.orders converted by the catalog, every column but the blob receiptBlob, whose
# UTF-8 repair DuckDB cannot state; that column is checked against a decoder instead.
ORDERS_CONVERTED_EXCEPT_BLOB_SQL = """
SELECT orderId, shopId, customerId, orderStatus,
       coalesce(CAST(isGift AS INTEGER), 0) AS isGift, coalesce(CAST(priority AS INTEGER), 0) AS priority,
       coalesce(CAST(totalAmount AS DOUBLE), 0.0) AS totalAmount, coalesce(CAST(discountRate AS DOUBLE), 0.0) AS discountRate,
       currency, coalesce(date_diff('day', DATE '1970-01-01', orderDate), 0)::BIGINT AS orderDate,
       createdAt, updatedAt,
       coalesce(CAST(floor(epoch_ms(pickupTime) / 1000.0) AS BIGINT) * 1000, 0) AS pickupTime,
       coalesce(year(modelYear), 1970)::INTEGER AS modelYear,
       CASE WHEN flagBits = '\\x00'::BLOB THEN false WHEN flagBits = '\\x01'::BLOB THEN true END AS flagBits,
       remark, extJson, pointsUnsigned
FROM shop_orders
"""
