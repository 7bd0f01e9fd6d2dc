"""Jobs over the sf0.01 snapshot folder, checked against DuckDB SQL and brute force."""

import bisect
import os

import pyarrow.parquet as pq
import pytest

import compare
from snapkeep.plans import catalog_jobs, column_jobs, conversions, extract_jobs, load_jobs, scan_jobs
from snapkeep.streaming import jobs as stream_jobs

SQL_CHECKS = [
    (conversions.datetime_to_epoch_millis, conversions.EPOCH_MILLIS_SQL),
    (conversions.decimal_to_double, conversions.AMOUNTS_AS_DOUBLE_SQL),
    (conversions.timestamp_to_text, conversions.JAVA_DATE_TEXT_SQL),
    (conversions.date_to_epoch_days, conversions.ORDER_EPOCH_DAYS_SQL),
    (conversions.year_to_int, conversions.MODEL_YEAR_SQL),
    (conversions.decimal_to_text, conversions.AMOUNTS_AS_TEXT_SQL),
    (conversions.boolean_to_int, conversions.TINYINTS_AS_INT_SQL),
    (conversions.bit_to_boolean, conversions.FLAG_BITS_SQL),
    (conversions.conversion_null_audit, conversions.NULL_REPLACEMENT_AUDIT_SQL),
    (catalog_jobs.catalog_column_types, catalog_jobs.COLUMN_TYPES_SQL),
    (catalog_jobs.catalog_primary_keys, catalog_jobs.PRIMARY_KEYS_SQL),
    (catalog_jobs.catalog_type_census, catalog_jobs.TYPE_CENSUS_SQL),
    (catalog_jobs.catalog_target_ddl, catalog_jobs.TARGET_DDL_SQL),
    (catalog_jobs.catalog_schema_drift, catalog_jobs.SCHEMA_DRIFT_SQL),
    (scan_jobs.source_query_scan, scan_jobs.PAID_ORDERS_2024_DUCKDB_SQL),
    (scan_jobs.source_table_scan, scan_jobs.ORDER_LINES_SQL),
    (scan_jobs.range_partitioned_scan, scan_jobs.ORDERS_SQL),
    (scan_jobs.key_range_scan, scan_jobs.ORDER_LINES_SQL),
    (scan_jobs.keyless_table_scan, scan_jobs.EVENT_LOG_SQL),
    (scan_jobs.key_bounds, scan_jobs.ORDER_KEY_BOUNDS_SQL),
    (scan_jobs.range_partition_skew, scan_jobs.ORDER_RANGE_SKEW_SQL),
    (scan_jobs.shop_key_skew, scan_jobs.SHOP_SKEW_SQL),
    (scan_jobs.collection_count, scan_jobs.MEMBER_COUNT_SQL),
    (scan_jobs.document_parse_quarantine, scan_jobs.MEMBER_BAD_LINES_SQL),
    (scan_jobs.document_field_census, scan_jobs.MEMBER_FIELD_CENSUS_SQL),
    (scan_jobs.document_duplicate_ids, scan_jobs.MEMBER_DUPLICATE_IDS_SQL),
    (column_jobs.object_id_to_text, scan_jobs.MEMBER_OBJECT_IDS_SQL),
    (extract_jobs.null_key_quarantine, extract_jobs.NULL_KEY_ROWS_SQL),
    (extract_jobs.keyless_duplicate_rows, extract_jobs.REPEATED_EVENT_ROWS_SQL),
    (extract_jobs.duplicate_key_report, extract_jobs.REPEATED_BATCH_KEYS_SQL),
    (extract_jobs.batch_key_dedup, extract_jobs.BATCH_WINNERS_SQL),
    (column_jobs.lowercase_columns, column_jobs.EVENT_LOG_LOWER_SQL),
    (column_jobs.add_default_column, column_jobs.ORDERS_REDACTED_REMARK_SQL),
    (column_jobs.add_default_columns, column_jobs.ORDER_LINES_WITH_DEFAULTS_SQL),
    (column_jobs.set_nullability, column_jobs.ORDER_LINES_SQL),
    (column_jobs.require_keys, column_jobs.ORDERS_SQL),
    (load_jobs.resolve_load_specs, load_jobs.RESOLVED_SPECS_SQL),
    (load_jobs.load_order_lines_snapshot, load_jobs.ORDER_LINES_LOADED_SQL),
    (load_jobs.load_reconciliation, load_jobs.RECONCILIATION_SQL),
]

# Compared at one scale only: creating a keyed table keeps an existing one, and a
# full run of the load specs is long.
FIRST_CREATION_CHECKS = [
    (load_jobs.keyed_table_create, load_jobs.ORDER_LINES_COPY_SQL),
    (load_jobs.run_load_specs, load_jobs.RUN_STATUS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("job,sql", SQL_CHECKS + FIRST_CREATION_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS + FIRST_CREATION_CHECKS])
def test_matches_duckdb_sql(spark, sf001, con, job, sql):
    df = job(spark, sf001)
    columns, expected = compare.rows_of_duck(con, sql)
    assert df.columns == columns
    assert compare.diff(compare.rows_of_spark(df), expected) is None


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    columns, expected = compare.rows_of_duck(compare.duck(odd_dir), sql)
    assert df.columns == columns
    assert compare.diff(compare.rows_of_spark(df), expected) is None


def test_utf8_audit_matches_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "shop_orders.parquet"), columns=["orderId", "receiptBlob"]).to_pylist()
    expected = {}
    for row in table:
        blob = row["receiptBlob"]
        if blob is None:
            continue
        try:
            blob.decode("utf-8")
        except UnicodeDecodeError:
            text = blob.decode("utf-8", "replace")
            expected[row["orderId"]] = (len(blob), text.count("�") - blob.count("�".encode()))
    got = {r["orderId"]: (r["blob_bytes"], r["replaced"]) for r in conversions.blob_utf8_audit(spark, sf001).collect()}
    assert got == expected
    text = {r["orderId"]: r["receipt_text"] for r in conversions.value_to_text(spark, sf001).collect()}
    for row in table:
        blob = row["receiptBlob"]
        assert text[row["orderId"]] == ("" if blob is None else blob.decode("utf-8", "replace"))


def test_merge_paths_agree(spark, sf001):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    batched = rows(load_jobs.merge_order_updates(spark, sf001))
    once = rows(load_jobs.snapshot_merge(spark, sf001))
    streamed = rows(stream_jobs.stream_order_updates(spark, sf001))
    assert batched == once == streamed
    assert len({r[0] for r in batched}) == len(batched)


def test_reconciliation(spark, sf001):
    out = {r["target_table"]: r for r in load_jobs.load_reconciliation(spark, sf001).collect()}
    assert set(out) == {"dw.orders", "dw.order_lines", "dw.members"}
    assert all(r["matched"] for r in out.values())
    assert out["dw.orders"]["source_rows"] == out["dw.orders"]["target_rows"]


def test_resolve_specs(spark, sf001):
    status = {r["spec_id"]: r for r in load_jobs.resolve_load_specs(spark, sf001).collect()}
    assert {k: v["status"] for k, v in status.items() if v["status"] != "ok"} == {4: "no_key", 6: "unknown_key", 7: "unknown_key", 8: "no_data"}
    assert status[3]["key_columns"] == ["order_id", "line_no"] and status[3]["key_source"] == "catalog"
    assert status[1]["key_source"] == "spec"


def test_profile_is_close(spark, sf001, con):
    exact = dict(con.sql("SELECT 'orderId', count(DISTINCT orderId) FROM shop_orders UNION ALL SELECT 'remark', count(DISTINCT remark) FROM shop_orders").fetchall())
    got = {r["column_name"]: r["approx_distinct"] for r in scan_jobs.source_column_profile(spark, sf001).collect()}
    for name, count in exact.items():
        assert abs(got[name] - count) <= 0.05 * count


def test_object_ids_are_hex(spark, sf001):
    ids = [r["_id"] for r in column_jobs.object_id_to_text(spark, sf001).collect()]
    assert ids and all(len(i) == 24 and all(c in "0123456789abcdefABCDEF" for c in i) for i in ids)


def test_batch_reports_match_replay(spark, sf001):
    snapshot, extracts, keys, order = load_jobs.order_history(spark, sf001)
    cols = load_jobs.ORDER_COLUMNS
    table = {r["orderid"]: tuple(r[c] for c in cols) for r in snapshot.select(*cols).collect()}
    raw = extracts.select("batch_id", *cols).collect()
    summary, late = {}, set()
    for batch in sorted({r["batch_id"] for r in raw}):
        rows = [r for r in raw if r["batch_id"] == batch]
        winners = {}
        for r in rows:
            if r["orderid"] is None:
                continue
            rank = tuple((r[c] is not None, r[c]) for c in ["updatedat"] + [c for c in cols if c not in ("orderid", "updatedat")])
            if r["orderid"] not in winners or rank > winners[r["orderid"]][0]:
                winners[r["orderid"]] = (rank, tuple(r[c] for c in cols))
        new = changed = same = 0
        for key, (_, row) in winners.items():
            old = table.get(key)
            if old is None:
                new += 1
            elif old == row:
                same += 1
            else:
                changed += 1
            updated, stored = row[cols.index("updatedat")], (old or (None,) * len(cols))[cols.index("updatedat")]
            if updated is not None and stored is not None and updated < stored:
                late.add((batch, key, updated, stored))
        for key, (_, row) in winners.items():
            table[key] = row
        nulls = sum(r["orderid"] is None for r in rows)
        summary[batch] = (len(rows), nulls, len(winners), new, changed, same)
    got = {r[0]: tuple(r[1:]) for r in load_jobs.update_change_summary(spark, sf001).collect()}
    assert got == summary
    assert {tuple(r) for r in load_jobs.late_update_report(spark, sf001).collect()} == late


def test_balanced_bounds_within_one_percent(spark, sf001):
    column = pq.read_table(os.path.join(sf001, "shop_orders.parquet"), columns=["orderId"]).column("orderId").to_pylist()
    ids = sorted(x for x in column if x is not None)
    n = len(ids)
    cuts = sorted((r["cut_no"], r["cut_value"]) for r in scan_jobs.balanced_range_bounds(spark, sf001).collect())
    assert [c for c, _ in cuts] == list(range(1, 16))
    previous = None
    for cut_no, value in cuts:
        below = bisect.bisect_left(ids, value)
        assert abs(below - cut_no * n / 16) <= 0.01 * n
        assert previous is None or value >= previous
        previous = value


def test_null_key_fails_load_and_keeps_table(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    load_jobs.build_orders(spark, source)
    before = sorted(map(tuple, spark.table("dw.orders").collect()), key=repr)
    staged = tmp_path / "snapshot"
    for name in ("src_columns", "load_specs"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(str(staged / f"{name}.parquet"))
    orders = spark.read.parquet(os.path.join(source, "shop_orders.parquet"))
    # A made-up order row without a key, which no keyed table accepts.
    broken = orders.limit(1).withColumn("orderId", orders["orderId"] * None)
    orders.unionByName(broken).write.parquet(str(staged / "shop_orders.parquet"))
    with pytest.raises(Exception):
        load_jobs.build_orders(spark, str(staged))
    assert sorted(map(tuple, spark.table("dw.orders").collect()), key=repr) == before


def _documents(sf001):
    import json

    out = []
    for line in pq.read_table(os.path.join(sf001, "crm_member_docs.parquet")).column("doc").to_pylist():
        try:
            doc = json.loads(line)
        except (ValueError, TypeError):
            continue
        if isinstance(doc, dict) and doc.get("_id") is not None:
            out.append((line, doc))
    return out


def _kind(value):
    wrappers = {"$oid": "oid", "$numberLong": "long", "$numberDecimal": "decimal", "$date": "date", "$binary": "binary"}
    if isinstance(value, dict):
        return wrappers.get(next(iter(value)), "object") if len(value) == 1 else "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    return "number"


def test_document_reports_match_python(spark, sf001):
    import datetime

    docs = _documents(sf001)
    census = {}
    for _, doc in docs:
        for field, value in doc.items():
            entry = census.setdefault(field, [0, 0, set()])
            entry[0] += 1
            if value is not None:
                entry[1] += 1
                entry[2].add(_kind(value))
    got = {r["field"]: [r["documents"], r["non_null"], set(r["kinds"])] for r in scan_jobs.document_field_census(spark, sf001).collect()}
    assert got == census

    def instant(doc):
        value = (doc.get("updatedAt") or {}).get("$date")
        if isinstance(value, dict):
            return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(value["$numberLong"]))
        if isinstance(value, str):
            return datetime.datetime.fromisoformat(value.replace("Z", "+00:00")).replace(tzinfo=None)
        return None

    groups = {}
    for line, doc in docs:
        groups.setdefault(doc["_id"]["$oid"], []).append((line, instant(doc)))
    expected = {
        key: (len(items), len({line for line, _ in items}), max((t for _, t in items if t is not None), default=None))
        for key, items in groups.items()
        if len(items) > 1
    }
    got = {r["_id"]: (r["copies"], r["versions"], r["latest_updated_at"]) for r in scan_jobs.document_duplicate_ids(spark, sf001).collect()}
    assert got == expected

    ids = sorted((doc["_id"]["$oid"], int(doc["memberNo"]["$numberLong"]) if "memberNo" in doc else None) for _, doc in docs)
    assert sorted(tuple(r) for r in column_jobs.object_id_to_text(spark, sf001).collect()) == ids


def test_member_winners_match_python(spark, sf001):
    import datetime

    def instant(value):
        if isinstance(value, dict) and "$date" in value:
            value = value["$date"]
            if isinstance(value, dict):
                return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(value["$numberLong"]))
            return datetime.datetime.fromisoformat(value.replace("Z", "+00:00")).replace(tzinfo=None)
        return None

    def text(ts):
        if ts is None:
            return None
        out = ts.strftime("%Y-%m-%d %H:%M:%S")
        frac = f"{ts.microsecond:06d}".rstrip("0")
        return out + ("." + frac if frac else "")

    best = {}
    for line, doc in _documents(sf001):
        key = (instant(doc.get("updatedAt")) is not None, instant(doc.get("updatedAt")) or datetime.datetime.min, line)
        oid = doc["_id"]["$oid"]
        if oid not in best or key > best[oid][0]:
            best[oid] = (key, doc)
    got = {r["_id"]: r for r in load_jobs.load_members_snapshot(spark, sf001).collect()}
    assert set(got) == set(best)
    for oid, (_, doc) in best.items():
        row = got[oid]
        assert row["email"] == doc.get("email") and row["status"] == doc.get("status") and row["name"] == doc.get("name")
        assert row["memberno"] == int(doc["memberNo"]["$numberLong"])
        assert row["updatedat"] == text(instant(doc.get("updatedAt")))
        assert row["createdat"] == text(instant(doc.get("createdAt")))
        assert row["balance"] == (doc.get("balance") or {}).get("$numberDecimal")
        level = doc.get("level")
        assert row["level"] == (None if level is None else str(level))
        assert (row["etl_version"], row["loaded_at"], row["source"]) == (7, None, "crm-export")


def test_folded_batches_equal_sequential(spark, data_root):
    from snapkeep.plans import jobs
    from snapkeep.sources.folder import SnapshotFolder

    sf001 = os.path.join(data_root, "sf0.001")

    sequential = sorted(map(tuple, load_jobs.merge_order_updates(spark, sf001).collect()), key=repr)
    f = SnapshotFolder(spark, sf001)
    spec = f.spec(load_jobs.ORDER_EXTRACTS_SPEC)

    load_jobs.build_orders(spark, sf001)
    jobs.merge_extract_batches(spark, spec, f.source(spec), f.catalog(), fold=True)
    assert sorted(map(tuple, spark.table("dw.orders").collect()), key=repr) == sequential

    class Stop(Exception):
        pass

    applied = []

    def stop_after_four(batch_id):
        applied.append(batch_id)
        if len(applied) == 4:
            raise Stop()

    load_jobs.build_orders(spark, sf001)
    with pytest.raises(Stop):
        jobs.merge_extract_batches(spark, spec, f.source(spec), f.catalog(), on_batch=stop_after_four)
    seen = []
    jobs.merge_extract_batches(spark, spec, f.source(spec), f.catalog(), applied=applied, on_batch=seen.append, fold=True)
    assert seen == list(range(5, 13))
    assert sorted(map(tuple, spark.table("dw.orders").collect()), key=repr) == sequential


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_normalize_relational_columns(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = column_jobs.normalize_relational(spark, path)
    columns, expected = compare.rows_of_duck(compare.duck(path), column_jobs.ORDERS_CONVERTED_EXCEPT_BLOB_SQL)
    assert [c for c in df.columns if c != "receiptBlob"] == columns
    assert compare.diff(compare.rows_of_spark(df.select(*columns)), expected) is None
    blobs = pq.read_table(os.path.join(path, "shop_orders.parquet"), columns=["orderId", "receiptBlob"]).to_pylist()
    text = {r["orderId"]: r["receiptBlob"] for r in df.select("orderId", "receiptBlob").collect()}
    assert text == {r["orderId"]: ("" if r["receiptBlob"] is None else r["receiptBlob"].decode("utf-8", "replace")) for r in blobs}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_normalize_event_log(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = sorted(map(tuple, column_jobs.normalize_event_log(spark, path).collect()), key=repr)
    rows = pq.read_table(os.path.join(path, "shop_event_log.parquet")).to_pylist()
    expected = sorted(
        (
            (r["LOG_TIME"].replace(tzinfo=None), r["LEVEL"], r["HOST"], r["MESSAGE"],
             "" if r["PAYLOAD"] is None else r["PAYLOAD"].decode("utf-8", "replace"), r["ORDER_REF"])
            for r in rows
        ),
        key=repr,
    )
    assert got == expected
