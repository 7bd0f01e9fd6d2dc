"""Conversion jobs over the orders snapshot, one per source-to-warehouse conversion.

Each reads ``shop_orders`` from a snapshot folder and returns the order key
with the converted columns, so a conversion can be checked or backfilled on
its own.  The audits find the values a conversion changes: NULLs replaced by a
constant (and real values that look the same afterwards), and bytes that are
not valid UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapkeep.functions.convert import convert_columns
from snapkeep.operators import profile
from snapkeep.operators.catalog import table_columns
from snapkeep.sources.folder import SnapshotFolder

ORDERS = "shop_orders"
ORDERS_SOURCE = "shop.orders"
KEY = ["orderId"]


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return SnapshotFolder(spark, folder).table(ORDERS)


def datetime_to_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """createdAt, updatedAt and the time pickupTime as whole-second epoch milliseconds."""
    return convert_columns(
        _orders(spark, folder),
        {
            "created_ms": ("createdAt", "datetime_to_epoch_millis"),
            "updated_ms": ("updatedAt", "datetime_to_epoch_millis"),
            "pickup_ms": ("pickupTime", "datetime_to_epoch_millis"),
        },
        keep=KEY,
    )


def decimal_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Decimal amounts as the nearest double, NULL as 0.0."""
    return convert_columns(
        _orders(spark, folder),
        {"total_amount": ("totalAmount", "decimal_to_double"), "discount_rate": ("discountRate", "decimal_to_double")},
        keep=KEY,
    )


def timestamp_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Instants as 'Www Mmm dd HH:mm:ss UTC yyyy', NULL as ''."""
    return convert_columns(
        _orders(spark, folder),
        {"created_text": ("createdAt", "timestamp_to_text"), "updated_text": ("updatedAt", "timestamp_to_text")},
        keep=KEY,
    )


def date_to_epoch_days(spark: SparkSession, folder: str) -> DataFrame:
    """orderDate as days since 1970-01-01, NULL as 0."""
    return convert_columns(_orders(spark, folder), {"order_days": ("orderDate", "date_to_epoch_days")}, keep=KEY)


def year_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """The year column modelYear (delivered as January 1) as its year, NULL as 1970."""
    return convert_columns(_orders(spark, folder), {"model_year": ("modelYear", "year_to_int")}, keep=KEY)


def decimal_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Decimal amounts as plain text with their scale, NULL as ''."""
    return convert_columns(
        _orders(spark, folder),
        {"total_text": ("totalAmount", "decimal_to_text"), "discount_text": ("discountRate", "decimal_to_text")},
        keep=KEY,
    )


def boolean_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """The tinyint columns isGift (a boolean) and priority as integers, NULL as 0."""
    return convert_columns(
        _orders(spark, folder),
        {"is_gift": ("isGift", "boolean_to_int"), "priority": ("priority", "boolean_to_int")},
        keep=KEY,
    )


def value_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """The blob receiptBlob as UTF-8 text, invalid sequences replaced, NULL as ''."""
    return convert_columns(_orders(spark, folder), {"receipt_text": ("receiptBlob", "value_to_text")}, keep=KEY)


def bit_to_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """The bit column flagBits as boolean: byte 0 false, byte 1 true, else NULL."""
    return convert_columns(_orders(spark, folder), {"flag": ("flagBits", "bit_to_boolean")}, keep=KEY)


def blob_utf8_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose receiptBlob is not valid UTF-8: byte length and replacements made."""
    return profile.blob_utf8_audit(_orders(spark, folder), "orderId", "receiptBlob")


def conversion_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per NULL-replacing conversion of shop.orders: NULLs filled and look-alike values."""
    f = SnapshotFolder(spark, folder)
    return profile.conversion_null_audit(f.table(ORDERS), table_columns(f.catalog(), ORDERS_SOURCE))


# DuckDB SQL for the conversion jobs, over the snapshot
# tables registered under their names.
EPOCH_MILLIS_SQL = """
SELECT orderId,
       coalesce(CAST(floor(epoch_ms(createdAt) / 1000.0) AS BIGINT) * 1000, 0) AS created_ms,
       coalesce(CAST(floor(epoch_ms(updatedAt) / 1000.0) AS BIGINT) * 1000, 0) AS updated_ms,
       coalesce(CAST(floor(epoch_ms(pickupTime) / 1000.0) AS BIGINT) * 1000, 0) AS pickup_ms
FROM shop_orders
"""

AMOUNTS_AS_DOUBLE_SQL = """
SELECT orderId,
       coalesce(CAST(totalAmount AS DOUBLE), 0.0) AS total_amount,
       coalesce(CAST(discountRate AS DOUBLE), 0.0) AS discount_rate
FROM shop_orders
"""

JAVA_DATE_TEXT_SQL = """
SELECT orderId,
       coalesce(strftime(timezone('UTC', createdAt), '%a %b %d %H:%M:%S UTC %Y'), '') AS created_text,
       coalesce(strftime(timezone('UTC', updatedAt), '%a %b %d %H:%M:%S UTC %Y'), '') AS updated_text
FROM shop_orders
"""

ORDER_EPOCH_DAYS_SQL = """
SELECT orderId, coalesce(date_diff('day', DATE '1970-01-01', orderDate), 0)::BIGINT AS order_days
FROM shop_orders
"""

MODEL_YEAR_SQL = """
SELECT orderId, coalesce(year(modelYear), 1970)::INTEGER AS model_year
FROM shop_orders
"""

AMOUNTS_AS_TEXT_SQL = """
SELECT orderId,
       coalesce(CAST(totalAmount AS VARCHAR), '') AS total_text,
       coalesce(CAST(discountRate AS VARCHAR), '') AS discount_text
FROM shop_orders
"""

TINYINTS_AS_INT_SQL = """
SELECT orderId,
       coalesce(CAST(isGift AS INTEGER), 0) AS is_gift,
       coalesce(CAST(priority AS INTEGER), 0) AS priority
FROM shop_orders
"""

FLAG_BITS_SQL = """
SELECT orderId,
       CASE WHEN flagBits = '\\x00'::BLOB THEN false WHEN flagBits = '\\x01'::BLOB THEN true END AS flag
FROM shop_orders
"""

NULL_REPLACEMENT_AUDIT_SQL = """
SELECT 'isGift' AS column_name, '0' AS replacement, count(*) FILTER (WHERE isGift IS NULL) AS null_rows,
       count(*) FILTER (WHERE CAST(isGift AS INTEGER) = 0) AS lookalike_rows FROM shop_orders
UNION ALL
SELECT 'priority', '0', count(*) FILTER (WHERE priority IS NULL), count(*) FILTER (WHERE priority = 0) FROM shop_orders
UNION ALL
SELECT 'totalAmount', '0.0', count(*) FILTER (WHERE totalAmount IS NULL),
       count(*) FILTER (WHERE CAST(totalAmount AS DOUBLE) = 0.0) FROM shop_orders
UNION ALL
SELECT 'discountRate', '0.0', count(*) FILTER (WHERE discountRate IS NULL),
       count(*) FILTER (WHERE CAST(discountRate AS DOUBLE) = 0.0) FROM shop_orders
UNION ALL
SELECT 'orderDate', '0', count(*) FILTER (WHERE orderDate IS NULL),
       count(*) FILTER (WHERE date_diff('day', DATE '1970-01-01', orderDate) = 0) FROM shop_orders
UNION ALL
SELECT 'pickupTime', '0', count(*) FILTER (WHERE pickupTime IS NULL),
       count(*) FILTER (WHERE floor(epoch_ms(pickupTime) / 1000.0) = 0) FROM shop_orders
UNION ALL
SELECT 'modelYear', '1970', count(*) FILTER (WHERE modelYear IS NULL),
       count(*) FILTER (WHERE year(modelYear) = 1970) FROM shop_orders
UNION ALL
SELECT 'receiptBlob', '', count(*) FILTER (WHERE receiptBlob IS NULL),
       count(*) FILTER (WHERE octet_length(receiptBlob) = 0) FROM shop_orders
"""
