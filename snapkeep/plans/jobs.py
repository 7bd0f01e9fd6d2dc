"""End-to-end load jobs: a relational table or a document collection into a keyed table.

Relational load: keys (spec or catalog) -> range-split read -> conversion by
catalog type -> default columns -> lower-cased names -> non-null keys -> one
row per key -> keyed table, replaced or merged.

Extract merge: incremental extracts carry a batch number; NULL-key rows are
set aside in a quarantine table, and the batches are upserted in batch order
(or folded into one upsert where the highest batch wins).

Document load: lines parsed once into a staged table -> bad lines
quarantined -> schema inferred from every document -> one document per
``_id`` (latest ``updatedAt``, then the greater line text) -> flattened to
text -> keyed table on ``_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.functions.convert import object_id_to_text
from snapkeep.operators.catalog import table_columns
from snapkeep.operators.columns import add_default_columns, lowercase_columns, require_keys
from snapkeep.operators.dedup import latest_per_key, split_null_keys
from snapkeep.operators.normalize import normalize_documents, normalize_relational
from snapkeep.plans.specs import LoadSpec
from snapkeep.sinks import keyed
from snapkeep.sources import documents as docsrc
from snapkeep.sources.collections import DECLARED
from snapkeep.sources.relational import even_range_scan

log = logging.getLogger(__name__)

BATCH = "batch_id"
EXTRACT_COLUMNS = ("batch_id", "extracted_at")


def spec_keys(spec: LoadSpec, catalog: DataFrame | None) -> list[str]:
    """The spec's keys, else the catalog primary key of its source table."""
    if spec.key_columns:
        return list(spec.key_columns)
    if catalog is None:
        return []
    return [c.name for c in table_columns(catalog, spec.source_table) if c.is_key]


def quarantine_name(target: str) -> str:
    return f"{target}_quarantine"


def save_quarantine(spark: SparkSession, rows: DataFrame, target: str) -> str:
    name = quarantine_name(target)
    keyed.publish_rows(spark, rows, name)
    return name


def relational_rows(spec: LoadSpec, source, catalog: DataFrame, split: bool = True) -> DataFrame:
    """Source rows converted by catalog type, with defaults and lower-cased names."""
    if split and source.needs_split and spec.partition_column and spec.num_partitions:
        df = even_range_scan(source, spec.source_table, spec.partition_column, int(spec.num_partitions))
    else:
        df = source.read(spec.source_table)
    return converted_rows(spec, df, catalog)


def converted_rows(spec: LoadSpec, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of the spec's source table converted by catalog type, with defaults and lower-cased names."""
    rows = lowercase_columns(normalize_relational(rows, table_columns(catalog, spec.source_table)))
    return add_default_columns(rows, spec.default_columns)


def load_relational_snapshot(
    spark: SparkSession, spec: LoadSpec, source, catalog: DataFrame, buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    """Full refresh of the spec's target from its source table.

    A NULL key fails the load before the new version is published, so the
    target stays as it was.
    """
    keys = [k.lower() for k in spec_keys(spec, catalog)]
    if not keys:
        raise ValueError(f"spec {spec.spec_id}: {spec.source_table} has no key")
    rows = relational_rows(spec, source, catalog)
    winners = keyed.prepare_keyed(rows, keys, spec.order_columns)
    return keyed.publish(spark, winners, spec.target, keys, buckets)


def extract_rows(spec: LoadSpec, source, catalog: DataFrame) -> DataFrame:
    """Extract rows converted like the snapshot, keeping their batch columns."""
    return relational_rows(spec, source, catalog, split=False)


def merge_extract_batches(
    spark: SparkSession,
    spec: LoadSpec,
    source,
    catalog: DataFrame,
    applied: Iterable[int] = (),
    on_batch: Callable[[int], None] | None = None,
    buckets: int = keyed.DEFAULT_BUCKETS,
    fold: bool = True,
) -> keyed.KeyedTable:
    """Upsert extract batches into the target in ``batch_id`` order, never deleting rows.

    NULL-key rows go to ``<target>_quarantine`` with their batch.  Within a
    batch the winner per key has the greatest ordering columns, then the
    greatest remaining columns.  A later batch always overwrites.  Batches in
    ``applied`` are skipped; ``on_batch`` is called after each batch is
    published, to record progress.

    With ``fold`` the pending batches are applied as one upsert in which the
    highest batch wins per key; without it, one after another: the same table,
    with one rewrite per batch.
    """
    keys = [k.lower() for k in spec_keys(spec, catalog)]
    order = [c.lower() for c in spec.order_columns]
    rows = extract_rows(spec, source, catalog)
    good, bad = split_null_keys(rows, keys)
    save_quarantine(spark, bad, spec.target)
    # Each batch is read from its own partition instead of converting the whole extract again.
    with keyed.staged_rows(spark, good, spec.target, BATCH) as staged:
        done = set(applied)
        pending = sorted(r[0] for r in staged.select(BATCH).distinct().collect() if r[0] not in done)
        info = keyed.table_info(spark, spec.target)
        if fold and pending:
            winners = fold_extracts(require_keys(staged.where(F.col(BATCH).isin(*pending)), keys), keys, order)
            if info is None:
                keyed.publish(spark, winners, spec.target, keys, buckets)
            else:
                keyed.upsert(spark, winners, spec.target, deduplicate=False)
        for batch_id in pending:
            if not fold:
                rows_of_batch = staged.where(F.col(BATCH) == F.lit(batch_id)).drop(*EXTRACT_COLUMNS)
                if info is None:
                    info = keyed.publish(spark, keyed.prepare_keyed(rows_of_batch, keys, order), spec.target, keys, buckets)
                else:
                    info = keyed.upsert(spark, rows_of_batch, spec.target, order)
            if on_batch is not None:
                on_batch(batch_id)
    return keyed.table_info(spark, spec.target)


def fold_extracts(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key over all batches: the highest batch wins, then ``order``, then the rest."""
    # When a row was extracted says nothing about which version is newer, so it may not break ties.
    rows = rows.drop(*[c for c in EXTRACT_COLUMNS if c != BATCH])
    return latest_per_key(rows, keys, [BATCH, *order]).drop(BATCH)


def merge_extracts_once(
    spark: SparkSession, spec: LoadSpec, source, catalog: DataFrame, buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    """Merge all extract batches as one batch: the target is created if missing, else upserted.

    Gives the same table as applying the batches one by one, with one rewrite.
    """
    keys = [k.lower() for k in spec_keys(spec, catalog)]
    order = [c.lower() for c in spec.order_columns]
    good, bad = split_null_keys(extract_rows(spec, source, catalog), keys)
    save_quarantine(spark, bad, spec.target)
    winners = fold_extracts(require_keys(good, keys), keys, order)
    if keyed.table_info(spark, spec.target) is None:
        return keyed.publish(spark, winners, spec.target, keys, buckets)
    return keyed.upsert(spark, winners, spec.target, deduplicate=False)


def replace_from_extracts(
    spark: SparkSession, spec: LoadSpec, source, catalog: DataFrame, buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    """Replace the target with the extracts reduced to one row per key."""
    keys = [k.lower() for k in spec_keys(spec, catalog)]
    order = [c.lower() for c in spec.order_columns]
    good, bad = split_null_keys(extract_rows(spec, source, catalog), keys)
    save_quarantine(spark, bad, spec.target)
    winners = fold_extracts(require_keys(good, keys), keys, order)
    return keyed.publish(spark, winners, spec.target, keys, buckets)


def flatten_members(docs: DataFrame, schema: T.StructType, defaults=(), keep: Sequence[str] = ()) -> DataFrame:
    """Parsed documents flattened to text, names lower-cased, ``_id`` as bare hex, defaults added; ``keep`` comes first."""
    flat = lowercase_columns(normalize_documents(docsrc.parse_documents(docs, schema, list(keep))))
    flat = flat.withColumn("_id", object_id_to_text(F.col("_id"), T.StringType()))
    return add_default_columns(flat, defaults)


def latest_staged_documents(
    staged: DataFrame, order_field: str = "updatedAt", per: Sequence[str] = (), ahead: Sequence[str] = ()
) -> DataFrame:
    """One parsed document per ``_id`` from staged lines: latest ``order_field``, then the greater text.

    With ``per`` there is one for each ``_id`` and value of these columns;
    columns ``ahead`` decide before ``order_field``, the greatest first.
    """
    docs = staged.where(F.col(docsrc.REASON).isNull())
    parsed = F.col(docsrc.PARSED)
    ranked = docs.select(
        *per,
        docsrc.document_id(parsed).alias("__id"),
        F.struct(*ahead, docsrc.document_instant(parsed, order_field).alias("t"), F.col(docsrc.LINE).alias("l")).alias("__o"),
        parsed.alias("__v"),
    )
    winners = ranked.groupBy(*per, "__id").agg(F.max_by("__v", "__o").alias(docsrc.PARSED))
    return winners.select(*per, docsrc.PARSED)


def load_document_collection(
    spark: SparkSession, spec: LoadSpec, lines: DataFrame, column: str = "doc", buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    """Full refresh of the spec's target from a document export.

    The lines are parsed once into a staged table; bad lines go to
    ``<target>_quarantine``, the schema comes from every document, and the new
    table is published only when complete.
    """
    keys = [k.lower() for k in (spec.key_columns or ("_id",))]
    # The staged lines hold their parsed values, so quarantine, schema and winners don't parse the text again.
    with keyed.staged_rows(spark, docsrc.with_key(docsrc.classify_lines(lines, column)), spec.target) as staged:
        save_quarantine(spark, staged.where(F.col(docsrc.REASON).isNotNull()).select(docsrc.LINE, docsrc.REASON), spec.target)
        schema = docsrc.infer_schema(staged.where(F.col(docsrc.REASON).isNull()), DECLARED.get(spec.source_table))
        order = spec.order_columns[0] if spec.order_columns else "updatedAt"
        winners = latest_staged_documents(staged, order)
        rows = require_keys(flatten_members(winners, schema, spec.default_columns), keys)
        rest = [c for c in rows.columns if c not in keys]
        return keyed.publish(spark, rows.select(*keys, *rest), spec.target, keys, buckets)
