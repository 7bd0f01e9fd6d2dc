"""Warehouse load jobs over a snapshot folder, driven by its load specs.

Each job builds its keyed target(s) and returns the published table.  The
order-extract jobs share the extract preparation of load spec 2: NULL-key rows
quarantined, extract columns dropped after use, values converted like the
snapshot.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators.dedup import split_null_keys
from snapkeep.plans import jobs, reports, runner
from snapkeep.plans.specs import LoadSpec, resolve_specs
from snapkeep.sinks import keyed
from snapkeep.sources import documents as docsrc
from snapkeep.sources.folder import SnapshotFolder

ORDERS_SNAPSHOT_SPEC = 1
ORDER_EXTRACTS_SPEC = 2
ORDER_LINES_SPEC = 3
MEMBERS_SPEC = 5
ORDERS_FLAGS_SPEC = 9
RUN_LOG = "dw.load_run_log"
ORDER_COLUMNS = [
    "orderid", "shopid", "customerid", "orderstatus", "isgift", "priority", "totalamount", "discountrate",
    "currency", "orderdate", "createdat", "updatedat", "pickuptime", "modelyear", "flagbits", "receiptblob",
    "remark", "extjson", "pointsunsigned",
]


def build_orders(spark: SparkSession, folder: str) -> keyed.KeyedTable:
    """Full refresh of dw.orders from the orders snapshot (load spec 1)."""
    f = SnapshotFolder(spark, folder)
    spec = f.spec(ORDERS_SNAPSHOT_SPEC)
    return jobs.load_relational_snapshot(spark, spec, f.source(spec), f.catalog())


def load_orders_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders replaced from shop.orders, typed by the catalog, 15 buckets on orderid."""
    return spark.table(build_orders(spark, folder).name)


def keyed_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of dw.orders (built by the snapshot load), keys non-nullable."""
    return keyed.read_keyed_table(spark, build_orders(spark, folder).name)


def load_order_lines_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """dw.order_lines replaced from shop.order_lines, keyed on the catalog's composite key."""
    f = SnapshotFolder(spark, folder)
    spec = f.spec(ORDER_LINES_SPEC)
    return spark.table(jobs.load_relational_snapshot(spark, spec, f.source(spec), f.catalog()).name)


def load_orders_redacted(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders_flags: orders with remark redacted and a non-null is_test flag."""
    f = SnapshotFolder(spark, folder)
    spec = f.spec(ORDERS_FLAGS_SPEC)
    return spark.table(jobs.load_relational_snapshot(spark, spec, f.source(spec), f.catalog()).name)


def load_members_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """dw.members replaced from the member export, one row per _id."""
    f = SnapshotFolder(spark, folder)
    spec = f.spec(MEMBERS_SPEC)
    return spark.table(jobs.load_document_collection(spark, spec, f.lines(spec)).name)


def keyed_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and files per bucket of dw.orders after the snapshot load, to spot skewed buckets."""
    return keyed.table_layout(spark, build_orders(spark, folder).name)


def keyed_table_create(spark: SparkSession, folder: str) -> DataFrame:
    """dw.order_lines_copy created anew from shop.order_lines; a second create without override keeps it."""
    lines = SnapshotFolder(spark, folder).table("shop_order_lines")
    keyed.create_keyed_table(spark, lines, "dw.order_lines_copy", ["order_id", "line_no"])
    info = keyed.create_keyed_table(spark, lines.limit(0), "dw.order_lines_copy", ["order_id", "line_no"], override=False)
    return spark.table(info.name)


def _extracts(spark: SparkSession, folder: str) -> tuple[SnapshotFolder, LoadSpec]:
    f = SnapshotFolder(spark, folder)
    return f, f.spec(ORDER_EXTRACTS_SPEC)


def merge_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders from the snapshot, then the twelve daily extracts upserted in batch order."""
    build_orders(spark, folder)
    f, spec = _extracts(spark, folder)
    return spark.table(jobs.merge_extract_batches(spark, spec, f.source(spec), f.catalog()).name)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders from the snapshot, then extract batch 1 upserted."""
    build_orders(spark, folder)
    f, spec = _extracts(spark, folder)
    keys = [k.lower() for k in jobs.spec_keys(spec, f.catalog())]
    rows = jobs.extract_rows(spec, f.source(spec), f.catalog()).where(F.col(jobs.BATCH) == 1)
    good, bad = split_null_keys(rows, keys)
    jobs.save_quarantine(spark, bad, spec.target)
    order = [c.lower() for c in spec.order_columns]
    return spark.table(keyed.upsert(spark, good.drop(*jobs.EXTRACT_COLUMNS), spec.target, order).name)


def snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders from the snapshot, then all extracts merged as one batch."""
    build_orders(spark, folder)
    f, spec = _extracts(spark, folder)
    return spark.table(jobs.merge_extracts_once(spark, spec, f.source(spec), f.catalog()).name)


def snapshot_replace(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders_latest replaced by the extracts reduced to one row per key, no defaults."""
    f, spec = _extracts(spark, folder)
    latest = replace(spec, target_table="dw.orders_latest", default_columns=())
    return spark.table(jobs.replace_from_extracts(spark, latest, f.source(latest), f.catalog()).name)


def changed_keys_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dw.orders rows of every key that appears in the extracts."""
    table = build_orders(spark, folder)
    updates = SnapshotFolder(spark, folder).table("shop_order_updates")
    # Distinct first: repeats of one key are combined in each task before the join.
    keys = updates.where(F.col("orderId").isNotNull()).select(F.col("orderId").alias("orderid")).distinct()
    return keyed.read_keyed_table(spark, table.name).join(keys, "orderid", "left_semi")


def order_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
    """What dw.orders is made of, converted: the snapshot's rows and those of all extracts; its keys and ordering columns."""
    f = SnapshotFolder(spark, folder)
    snapshot_spec = f.spec(ORDERS_SNAPSHOT_SPEC)
    extract_spec = f.spec(ORDER_EXTRACTS_SPEC)
    catalog = f.catalog()
    snapshot = jobs.relational_rows(snapshot_spec, f.source(snapshot_spec), catalog, split=False)
    extracts = jobs.extract_rows(extract_spec, f.source(extract_spec), catalog)
    keys = [k.lower() for k in jobs.spec_keys(extract_spec, catalog)]
    order = [c.lower() for c in extract_spec.order_columns]
    return snapshot, extracts, keys, order


def update_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract batch: rows, NULL keys, and keys inserted, changed or left as they were."""
    snapshot, extracts, keys, order = order_history(spark, folder)
    return reports.update_change_summary(snapshot, extracts, keys, order, ORDER_COLUMNS)


def late_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batch winners older (by updatedAt) than the row stored just before the batch."""
    snapshot, extracts, keys, order = order_history(spark, folder)
    late = reports.late_updates(snapshot, extracts, keys, order, ORDER_COLUMNS, "updatedat")
    return late.select(F.col("batch_id").cast("long"), F.col("orderid").alias("orderId"), "updated_at", "stored_updated_at")


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """dw.orders_history: every version an order had in dw.orders, with the batches that brought and replaced it."""
    snapshot, extracts, keys, order = order_history(spark, folder)
    versions = reports.version_history(snapshot, extracts, keys, order, ORDER_COLUMNS)
    return spark.table(keyed.create_keyed_table(spark, versions, "dw.orders_history", [*keys, "version"], override=True).name)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows, NULL and distinct keys against target rows for the three snapshot loads."""
    f = SnapshotFolder(spark, folder)
    orders = build_orders(spark, folder)
    lines_spec = f.spec(ORDER_LINES_SPEC)
    lines = jobs.load_relational_snapshot(spark, lines_spec, f.source(lines_spec), f.catalog())
    members_spec = f.spec(MEMBERS_SPEC)
    members = jobs.load_document_collection(spark, members_spec, f.lines(members_spec))
    documents = docsrc.with_key(docsrc.classify_lines(f.lines(members_spec))).where(F.col(docsrc.REASON).isNull())
    member_docs = documents.select(docsrc.document_id(F.col(docsrc.PARSED)).alias("_id"))
    parts = [
        reports.reconcile(f.table("shop_orders"), ["orderId"], spark.table(orders.name), orders.name),
        reports.reconcile(f.table("shop_order_lines"), ["order_id", "line_no"], spark.table(lines.name), lines.name),
        reports.reconcile(member_docs, ["_id"], spark.table(members.name), members.name),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_load_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Every load spec checked against the catalog: target, keys, key source, status."""
    f = SnapshotFolder(spark, folder)
    return resolve_specs(f.specs(), f.catalog())


def _factories(f: SnapshotFolder):
    return (lambda spec: f.source(spec)), (lambda spec: f.lines(spec))


def run_load_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Run every load spec once in spec_id order; one status row per spec."""
    f = SnapshotFolder(spark, folder)
    source_for, lines_for = _factories(f)
    return runner.run_load_specs(spark, f.specs(), f.catalog(), source_for, lines_for, log_table=RUN_LOG)


def resume_load_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the latest stopped run of the load specs; status rows as an uninterrupted run."""
    f = SnapshotFolder(spark, folder)
    source_for, lines_for = _factories(f)
    return runner.resume_load_specs(spark, f.specs(), f.catalog(), source_for, lines_for, log_table=RUN_LOG)


# DuckDB SQL for validating the load specs.
RESOLVED_SPECS_SQL = """
WITH keys AS (
  SELECT table_schema || '.' || table_name AS source_table,
         coalesce(list(column_name ORDER BY ordinal_position) FILTER (WHERE column_key = 'PRI'), []) AS catalog_keys,
         list(column_name) AS catalog_columns
  FROM src_columns GROUP BY 1),
resolved AS (
  SELECT s.spec_id, coalesce(s.target_table, s.source_table) AS target_table, s.data_table, s.source_kind,
         CASE WHEN len(coalesce(s.key_columns, [])) > 0 THEN s.key_columns ELSE coalesce(k.catalog_keys, []) END AS key_columns,
         CASE WHEN len(coalesce(s.key_columns, [])) > 0 THEN 'spec' ELSE 'catalog' END AS key_source,
         coalesce(k.catalog_columns, []) AS catalog_columns
  FROM load_specs s LEFT JOIN keys k ON k.source_table = s.source_table)
SELECT CAST(spec_id AS BIGINT) AS spec_id, target_table, key_columns, key_source,
       CASE WHEN data_table IS NULL THEN 'no_data'
            WHEN len(key_columns) = 0 THEN 'no_key'
            WHEN source_kind <> 'document' AND len(list_filter(key_columns, lambda x: NOT list_contains(catalog_columns, x))) > 0 THEN 'unknown_key'
            ELSE 'ok' END AS status
FROM resolved
"""

ORDER_LINES_LOADED_SQL = """
SELECT order_id, line_no, sku, item_name, qty,
       coalesce(CAST(unit_price AS DOUBLE), 0.0) AS unit_price,
       coalesce(CAST(line_amount AS DOUBLE), 0.0) AS line_amount,
       CAST(tax_rate AS DOUBLE) AS tax_rate, created_at, is_deleted,
       CAST(7 AS BIGINT) AS etl_version, CAST(NULL AS TIMESTAMPTZ) AS loaded_at
FROM shop_order_lines
WHERE order_id IS NOT NULL AND line_no IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY order_id, line_no
  ORDER BY sku DESC NULLS LAST, item_name DESC NULLS LAST, qty DESC NULLS LAST,
           coalesce(CAST(unit_price AS DOUBLE), 0.0) DESC, coalesce(CAST(line_amount AS DOUBLE), 0.0) DESC,
           CAST(tax_rate AS DOUBLE) DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) = 1
"""

ORDER_LINES_COPY_SQL = "SELECT * FROM shop_order_lines"

_MEMBER_IDS = """
SELECT coalesce(json_extract_string(doc, '$._id."$oid"'), json_extract_string(doc, '$._id')) AS id
FROM crm_member_docs
WHERE json_valid(doc) AND regexp_matches(doc, '^\\s*\\{')
  AND coalesce(json_type(json_extract(doc, '$._id')), 'NULL') <> 'NULL'
"""

RECONCILIATION_SQL = f"""
SELECT 'dw.orders' AS target_table, count(*) AS source_rows, count(*) FILTER (WHERE orderId IS NULL) AS null_key_rows,
       count(DISTINCT orderId) AS distinct_keys, count(DISTINCT orderId) AS target_rows, true AS matched
FROM shop_orders
UNION ALL
SELECT 'dw.order_lines', count(*), count(*) FILTER (WHERE order_id IS NULL OR line_no IS NULL),
       count(DISTINCT (order_id, line_no)) FILTER (WHERE order_id IS NOT NULL AND line_no IS NOT NULL),
       count(DISTINCT (order_id, line_no)) FILTER (WHERE order_id IS NOT NULL AND line_no IS NOT NULL), true
FROM shop_order_lines
UNION ALL
SELECT 'dw.members', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id), count(DISTINCT id), true
FROM ({_MEMBER_IDS})
"""

# Status rows of one run over this folder's specs: the validation decides
# loaded or failed, and a loaded target holds one row per distinct key.
RUN_STATUS_SQL = f"""
WITH resolved AS ({RESOLVED_SPECS_SQL}),
counts AS (
  SELECT 1 AS spec_id, count(DISTINCT orderId) AS n FROM shop_orders
  UNION ALL
  SELECT 2, count(DISTINCT k) FROM (SELECT orderId AS k FROM shop_orders
                                    UNION ALL SELECT orderId FROM shop_order_updates WHERE orderId IS NOT NULL)
  UNION ALL
  SELECT 3, count(DISTINCT (order_id, line_no)) FROM shop_order_lines
  UNION ALL
  SELECT 5, count(DISTINCT id) FROM ({_MEMBER_IDS})
  UNION ALL
  SELECT 9, count(DISTINCT orderId) FROM shop_orders)
SELECT r.spec_id, r.target_table, s.load_mode,
       CASE WHEN r.status = 'ok' THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN r.status = 'ok' THEN NULL ELSE r.status END AS reason,
       CASE WHEN r.status = 'ok' THEN c.n END AS rows_written
FROM resolved r JOIN load_specs s ON s.spec_id = r.spec_id LEFT JOIN counts c ON c.spec_id = r.spec_id
"""
