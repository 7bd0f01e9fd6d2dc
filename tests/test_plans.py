"""Physical plans: no Python evaluation, pruned scans, filters at the source, generated code."""

import re

import pytest

from snapkeep.plans import catalog_jobs, column_jobs, conversions, extract_jobs, jobs, scan_jobs
from snapkeep.sinks import keyed
from snapkeep.sources.folder import SnapshotFolder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "ExistingRDD")

JOBS = [
    conversions.datetime_to_epoch_millis,
    conversions.decimal_to_text,
    conversions.value_to_text,
    conversions.conversion_null_audit,
    conversions.blob_utf8_audit,
    column_jobs.normalize_relational,
    column_jobs.normalize_documents,
    column_jobs.object_id_to_text,
    catalog_jobs.catalog_target_ddl,
    scan_jobs.source_column_profile,
    scan_jobs.document_field_census,
    extract_jobs.batch_key_dedup,
]


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_conversion_reads_only_its_columns(spark, sf001):
    df = conversions.decimal_to_double(spark, sf001)
    df.collect()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().executedPlan().toString())
    assert schemas == ["struct<orderId:bigint,totalAmount:decimal(12,2),discountRate:decimal(5,4)>"]


def test_load_plan_is_generated_code(spark, sf001):
    f = SnapshotFolder(spark, sf001)
    spec = f.spec(1)
    rows = jobs.relational_rows(spec, f.source(spec), f.catalog())
    winners = keyed.prepare_keyed(rows, ["orderid"], spec.order_columns)
    winners.collect()
    plan = executed(winners)
    assert "isFinalPlan=true" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert re.search(r"\*\(\d+\) Project", plan)
    # The snapshot is read once, not once per key range.
    assert plan.split("== Initial Plan ==")[0].count("ReadSchema") == 1
