"""Later exports of the member collection: merged into dw.members, and what each of them changes.

The lines of the snapshot and of all exports are parsed once into a staged
table, the snapshot as export 0.  Their common schema renders nested objects, so
that equal objects have equal text whichever export they came with.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.operators.columns import add_default_columns, require_keys
from snapkeep.plans import jobs, load_jobs
from snapkeep.plans.specs import LoadSpec
from snapkeep.sinks import keyed
from snapkeep.sources import documents as docsrc
from snapkeep.sources.collections import MEMBER_DOCUMENT
from snapkeep.sources.folder import SnapshotFolder

MEMBER_EXPORTS = "crm_member_updates"
EXPORT = "export_id"


@contextmanager
def _staged_exports(spark: SparkSession, folder: str) -> Iterator[tuple[LoadSpec, DataFrame]]:
    f = SnapshotFolder(spark, folder)
    spec = f.spec(load_jobs.MEMBERS_SPEC)
    snapshot = f.lines(spec).select(F.lit(0).cast("long").alias(EXPORT), "doc")
    later = f.table(MEMBER_EXPORTS).select(F.col(EXPORT).cast("long").alias(EXPORT), "doc")
    lines = docsrc.with_key(docsrc.classify_lines(snapshot.union(later), "doc", EXPORT))
    with keyed.staged_rows(spark, lines, spec.target) as staged:
        yield spec, staged


def _flattened(staged: DataFrame, winners: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``winners`` with the columns and types that the snapshot alone gives dw.members."""
    docs = staged.where(F.col(docsrc.REASON).isNull())
    own = docsrc.infer_schema(docs.where(F.col(EXPORT) == 0), MEMBER_DOCUMENT)
    table = jobs.flatten_members(docs.limit(0), own).schema
    common = T.StructType([field for field in docsrc.infer_schema(docs, MEMBER_DOCUMENT).fields if field.name in own.names])
    rows = jobs.flatten_members(winners, common, keep=keep)
    same = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if rows.schema[f.name].dataType != f.dataType else F.col(f"`{f.name}`") for f in table]
    return rows.select(*keep, *same)


def merge_member_updates(spark: SparkSession, folder: str) -> DataFrame:
    """dw.members from the snapshot and all later exports in one write: per _id the latest export's document.

    Within an export the latest updatedAt wins, then the greater line text.
    Members in no later export stay, and lines that are no documents go to
    dw.members_quarantine with their export.
    """
    with _staged_exports(spark, folder) as (spec, staged):
        jobs.save_quarantine(spark, staged.where(F.col(docsrc.REASON).isNotNull()).drop(docsrc.PARSED), spec.target)
        keys = [k.lower() for k in spec.key_columns]
        rows = _flattened(staged, jobs.latest_staged_documents(staged, spec.order_columns[0], ahead=[EXPORT]))
        rows = require_keys(add_default_columns(rows, spec.default_columns), keys)
        rest = [c for c in rows.columns if c not in keys]
        return spark.table(keyed.publish(spark, rows.select(*keys, *rest), spec.target, keys).name)


def member_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per later export: lines, bad lines, and members it adds to dw.members, changes or leaves as they were.

    The report is kept as table dw.members_changes.
    """
    with _staged_exports(spark, folder) as (spec, staged):
        lines = staged.where(F.col(EXPORT) > 0).groupBy(EXPORT).agg(
            F.count("*").alias("lines"), F.count_if(F.col(docsrc.REASON).isNotNull()).alias("bad_lines")
        )
        versions = _flattened(staged, jobs.latest_staged_documents(staged, spec.order_columns[0], per=[EXPORT]), [EXPORT])
        document = F.struct(*[F.col(f"`{c}`") for c in versions.columns if c != EXPORT])
        # A member has at most one row per export.
        before = F.lag(document).over(Window.partitionBy("_id").orderBy(EXPORT))
        known, same = F.col("old").isNotNull(), F.col("new").eqNullSafe(F.col("old"))
        changes = versions.select(EXPORT, document.alias("new"), before.alias("old")).groupBy(EXPORT).agg(
            F.count("*").alias("distinct_ids"),
            F.count_if(~known).alias("new_ids"),
            F.count_if(known & ~same).alias("changed_ids"),
            F.count_if(known & same).alias("unchanged_ids"),
        )
        counts = ["distinct_ids", "new_ids", "changed_ids", "unchanged_ids"]
        report = lines.join(changes, EXPORT, "left").na.fill(0, counts).select(EXPORT, "lines", "bad_lines", *counts)
        keyed.publish_rows(spark, report, f"{spec.target}_changes")
        return spark.table(f"{spec.target}_changes")
