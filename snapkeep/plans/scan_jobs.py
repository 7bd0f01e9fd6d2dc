"""Read jobs against the relational source and the document export, and load-planning profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators import profile
from snapkeep.operators.catalog import table_primary_key
from snapkeep.operators.ranges import even_value_ranges
from snapkeep.sources import documents as docsrc
from snapkeep.sources.folder import SnapshotFolder
from snapkeep.sources.relational import key_range_scan as key_range_scan_op
from snapkeep.sources.relational import query_scan, range_scan, table_scan

SPLITS = 16

# Paid orders created in 2024, evaluated by the source; {orders} is shop.orders.
PAID_ORDERS_2024_SQL = """
SELECT orderId, shopId, totalAmount, createdAt
FROM {orders}
WHERE orderStatus = 'PAID'
  AND createdAt >= TIMESTAMP '2024-01-01 00:00:00Z'
  AND createdAt < TIMESTAMP '2025-01-01 00:00:00Z'
"""


def source_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All of shop.order_lines in one serial read."""
    return table_scan(SnapshotFolder(spark, folder).source(), "shop.order_lines")


def source_query_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Paid 2024 orders selected by the source itself, not after a full read."""
    return query_scan(SnapshotFolder(spark, folder).source(), PAID_ORDERS_2024_SQL, orders="shop.orders")


def range_partitioned_scan(spark: SparkSession, folder: str) -> DataFrame:
    """shop.orders read in 16 equal-width orderId ranges, each by its own read."""
    return range_scan(SnapshotFolder(spark, folder).source(), "shop.orders", "orderId", SPLITS)


def key_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """shop.order_lines split on the first column of its catalog primary key."""
    f = SnapshotFolder(spark, folder)
    keys = table_primary_key(f.catalog(), "shop.order_lines")
    return key_range_scan_op(f.source(), "shop.order_lines", keys, SPLITS)


def keyless_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """shop.event_log, which has no key: the split falls back to one serial read."""
    f = SnapshotFolder(spark, folder)
    keys = table_primary_key(f.catalog(), "shop.event_log")
    return key_range_scan_op(f.source(), "shop.event_log", keys, SPLITS)


def document_collection_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The member export as typed rows, schema inferred from every document."""
    return docsrc.document_scan(SnapshotFolder(spark, folder).table("crm_member_docs"))


def even_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 even read ranges each for a date, a decimal and a text column, with their values and rows; range 0 holds NULLs."""
    source, rows = SnapshotFolder(spark, folder), []
    for table, column in (("shop_orders", "orderDate"), ("shop_orders", "totalAmount"), ("shop_order_lines", "sku")):
        data = source.table(table)
        found = even_value_ranges(data, column, SPLITS)
        rows.append((column, 0, None, None, data.where(F.col(column).isNull()).count()))
        rows += [(column, i, str(r.first), str(r.last), r.rows) for i, r in enumerate(found, 1)]
        rows += [(column, i, None, None, 0) for i in range(len(found) + 1, SPLITS + 1)]
    return spark.createDataFrame(rows, "column_name string, range_no int, first_value string, last_value string, rows long")


def key_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum orderId, the bounds of a range-split read."""
    return profile.key_bounds(SnapshotFolder(spark, folder).table("shop_orders"), "orderId")


def range_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per equal-width orderId range, to size a range-split read."""
    return profile.range_partition_skew(SnapshotFolder(spark, folder).table("shop_orders"), "orderId", SPLITS)


def balanced_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """15 approximate orderId cut points giving 16 ranges of nearly equal row counts."""
    return profile.balanced_range_bounds(SnapshotFolder(spark, folder).table("shop_orders"), "orderId", SPLITS)


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row, NULL and approximate distinct counts of every shop.orders column."""
    return profile.column_profile(SnapshotFolder(spark, folder).table("shop_orders"))


def shop_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 shops holding most orders, with their share of all rows."""
    return profile.top_key_counts(SnapshotFolder(spark, folder).table("shop_orders"), "shopId", 20)


def collection_count(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, distinct ids and bad lines of the member export."""
    return docsrc.collection_count(SnapshotFolder(spark, folder).table("crm_member_docs"))


def document_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level document field: presence, non-null count and value kinds."""
    return docsrc.field_census(SnapshotFolder(spark, folder).table("crm_member_docs"))


def document_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are not documents, with the reason."""
    return docsrc.bad_lines(SnapshotFolder(spark, folder).table("crm_member_docs"))


def document_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Member ids exported more than once: copies, distinct versions, latest update."""
    return docsrc.duplicate_ids(SnapshotFolder(spark, folder).table("crm_member_docs"))


# DuckDB SQL for the read and profile jobs.
PAID_ORDERS_2024_DUCKDB_SQL = """
SELECT orderId, shopId, totalAmount, createdAt FROM shop_orders
WHERE orderStatus = 'PAID'
  AND createdAt >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND createdAt < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

ORDER_LINES_SQL = "SELECT * FROM shop_order_lines"

ORDERS_SQL = "SELECT * FROM shop_orders"

EVENT_LOG_SQL = "SELECT * FROM shop_event_log"

ORDER_KEY_BOUNDS_SQL = "SELECT min(orderId) AS min_key, max(orderId) AS max_key FROM shop_orders"

ORDER_RANGE_SKEW_SQL = """
WITH b AS (SELECT min(orderId) AS lo, max(orderId) AS hi FROM shop_orders),
     o AS (SELECT orderId, CAST((16 * CAST(orderId - lo AS HUGEINT)) // (hi - lo + 1) AS INTEGER) AS range_no
           FROM shop_orders, b WHERE orderId IS NOT NULL),
     r AS (SELECT CAST(unnest(range(16)) AS INTEGER) AS range_no)
SELECT r.range_no, count(o.orderId) AS rows, min(o.orderId) AS min_id, max(o.orderId) AS max_id
FROM r LEFT JOIN o ON o.range_no = r.range_no
GROUP BY r.range_no
"""

SHOP_SKEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, shopId) AS INTEGER) AS rank, shopId, count(*) AS rows,
       count(*) / (SELECT count(*) FROM shop_orders) AS share
FROM shop_orders GROUP BY shopId ORDER BY rows DESC, shopId LIMIT 20
"""

_MEMBER_LINES = """
SELECT doc,
       CASE WHEN regexp_matches(doc, '^\\s*$') THEN 'empty'
            WHEN NOT json_valid(doc) OR NOT regexp_matches(doc, '^\\s*\\{') THEN 'not_json'
            WHEN json_extract(doc, '$._id') IS NULL THEN 'no_id'
       END AS reason,
       CASE WHEN json_valid(doc) THEN coalesce(json_extract_string(doc, '$._id."$oid"'), json_extract_string(doc, '$._id')) END AS id
FROM crm_member_docs
"""

MEMBER_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE reason IS NULL) AS documents,
       count(DISTINCT id) FILTER (WHERE reason IS NULL) AS distinct_ids,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
FROM ({_MEMBER_LINES})
"""

MEMBER_BAD_LINES_SQL = f"SELECT doc AS line, reason FROM ({_MEMBER_LINES}) WHERE reason IS NOT NULL"

_MEMBER_DOCUMENTS = f"SELECT doc FROM ({_MEMBER_LINES}) WHERE reason IS NULL"

MEMBER_FIELD_CENSUS_SQL = f"""
WITH fields AS (SELECT unnest(json_keys(doc)) AS field, doc FROM ({_MEMBER_DOCUMENTS})),
vals AS (SELECT field, json_extract(doc, '$."' || field || '"') AS v FROM fields),
kinds AS (
  SELECT field, v,
         CASE WHEN json_type(v) = 'NULL' THEN NULL
              WHEN json_type(v) = 'OBJECT' AND len(json_keys(v)) = 1 THEN
                CASE json_keys(v)[1] WHEN '$oid' THEN 'oid' WHEN '$numberLong' THEN 'long'
                     WHEN '$numberDecimal' THEN 'decimal' WHEN '$date' THEN 'date' WHEN '$binary' THEN 'binary'
                     ELSE 'object' END
              WHEN json_type(v) = 'OBJECT' THEN 'object'
              WHEN json_type(v) = 'ARRAY' THEN 'array'
              WHEN json_type(v) = 'VARCHAR' THEN 'string'
              WHEN json_type(v) = 'BOOLEAN' THEN 'boolean'
              ELSE 'number' END AS kind
  FROM vals)
SELECT field, count(*) AS documents, count(kind) AS non_null,
       list_sort(list_distinct(coalesce(list(kind) FILTER (WHERE kind IS NOT NULL), []))) AS kinds
FROM kinds GROUP BY field
"""

MEMBER_DUPLICATE_IDS_SQL = f"""
WITH d AS (
  SELECT coalesce(json_extract_string(doc, '$._id."$oid"'), json_extract_string(doc, '$._id')) AS id, doc,
         CASE WHEN json_type(json_extract(doc, '$.updatedAt."$date"')) = 'OBJECT'
              THEN make_timestamp(TRY_CAST(json_extract_string(doc, '$.updatedAt."$date"."$numberLong"') AS BIGINT) * 1000)
              ELSE TRY_CAST(json_extract_string(doc, '$.updatedAt."$date"') AS TIMESTAMPTZ) END AS updated
  FROM ({_MEMBER_DOCUMENTS}))
SELECT id AS _id, count(*) AS copies, count(DISTINCT doc) AS versions, max(updated) AS latest_updated_at
FROM d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

MEMBER_OBJECT_IDS_SQL = f"""
SELECT json_extract_string(doc, '$._id."$oid"') AS _id,
       TRY_CAST(json_extract_string(doc, '$.memberNo."$numberLong"') AS BIGINT) AS memberNo
FROM ({_MEMBER_DOCUMENTS})
"""
