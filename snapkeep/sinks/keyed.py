"""Keyed warehouse tables: one row per primary key, hash-bucketed on the keys.

A keyed table ``db.name`` is published as a view over a version table
``db.name__v<version>``.  The version has one catalog partition per bucket, and
each partition names the folder that holds the bucket.  A write makes a part,
``db.name__p<version>``, with the buckets that it changes; the new version
takes those from the part and all others from where the version before has
them.  Only then does ``CREATE OR REPLACE VIEW`` point the name at the new
version (a single catalog update).  Readers therefore never see a half-written
table, and a failed write leaves the published table as it was.

Versions are kept for readers that opened the table before: see
:func:`versions` and :func:`expire_versions`.

Buckets are written with ``bucketBy(buckets, *keys).sortBy(*keys)``: a later
join or upsert on the keys reads the stored side bucket by bucket without
shuffling it.  :func:`lookup` reads only the buckets of the keys asked for, and
in them only the row groups whose statistics and Bloom filters admit a key.
The bucket count sets the write parallelism of the stored side, and how finely
upserts pick what they rewrite; raise it with the table size (the default of 15
suits tables up to some hundred GB).

Upserts follow these rules: a supplied value overwrites the stored one even
when it is NULL; a column the batch omits keeps its stored value in existing
rows and is NULL in new rows; an unknown column, a changed type or a
different key list is an error; key columns come first, in key order;
duplicate keys in a batch reduce to one deterministic row first.  There is one
writer per table at a time.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.operators.columns import lowercase_columns, require_keys
from snapkeep.operators.dedup import latest_per_key

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 15
PROP_KEYS = "snapkeep.keys"
PROP_BUCKETS = "snapkeep.buckets"
PROP_PHYSICAL = "snapkeep.physical"
PROP_PARTS = "snapkeep.parts"
PROP_PUBLISHED = "snapkeep.published"
MARKER = "__from_batch"
BUCKET = "__bucket"
STAMP = "%Y%m%d%H%M%S"
#: Seconds for which a version stays readable after a newer one has been published.
KEEP_SECONDS = 24 * 3600
#: Up to this many keys are looked up one by one; more are joined with the buckets that hold them.
LOOKUP_KEYS = 1000

#: Tables with files that this process has written; it removes no others.
_written: set[str] = set()


@dataclass(frozen=True)
class KeyedTable:
    name: str
    keys: tuple[str, ...]
    buckets: int
    physical: str


def _split(name: str) -> tuple[str, str]:
    db, _, table = name.rpartition(".")
    if not db:
        raise ValueError(f"table names are written 'database.table': {name!r}")
    return db, table


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_split(name)[0]}`")


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}


def table_info(spark: SparkSession, name: str) -> KeyedTable | None:
    """The published keyed table, or None when no table of that name exists."""
    if not spark.catalog.tableExists(name):
        return None
    props = _properties(spark, name)
    if PROP_PHYSICAL not in props:
        raise ValueError(f"{name} exists but is not a keyed table")
    keys = tuple(k for k in props[PROP_KEYS].split(",") if k)
    return KeyedTable(name, keys, int(props[PROP_BUCKETS]), props[PROP_PHYSICAL])


def _stamped(name: str, kind: str) -> str:
    return f"{name}__{kind}{time.strftime(STAMP, time.gmtime())}{uuid.uuid4().hex[:8]}"


def _listed(values: dict[str, str]) -> str:
    return ", ".join(f"'{k}' = '{v}'" for k, v in values.items())


@contextmanager
def _writing(spark: SparkSession, table: str) -> Iterator[None]:
    """Notes that this process writes ``table``, and drops it if the write stops half-way."""
    _written.add(table)
    try:
        yield
    except BaseException:
        _drop_written(spark, table)
        raise


def _drop_written(spark: SparkSession, table: str) -> None:
    if table in _written:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
        _written.discard(table)


def publish_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Write ``df`` as a new version of a table without keys, such as a quarantine, and point ``name`` at it.

    Each write has a version table of its own, so files left by a stopped
    write or by another session never stand in the way.
    """
    _ensure_database(spark, name)
    physical = _stamped(name, "v")
    with _writing(spark, physical):
        df.write.format("parquet").saveAsTable(physical)
        _show(spark, name, physical, spark.table(physical).columns, {PROP_PARTS: physical})
    _expire_if_due(spark, name)


def _show(spark: SparkSession, name: str, physical: str, columns: Sequence[str], properties: dict[str, str]) -> None:
    """Point ``name`` at a complete version."""
    properties = properties | {PROP_PHYSICAL: physical, PROP_PUBLISHED: str(int(time.time()))}
    spark.sql(f"ALTER TABLE {_quote(physical)} SET TBLPROPERTIES ({_listed(properties)})")
    selected = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} TBLPROPERTIES ({_listed(properties)}) AS SELECT {selected} FROM {_quote(physical)}")


@contextmanager
def staged_rows(spark: SparkSession, df: DataFrame, name: str, *partition_by: str) -> Iterator[DataFrame]:
    """``df`` written once for the steps inside the ``with`` block, and dropped after them.

    The written table cuts the lineage of what reads it.
    """
    _ensure_database(spark, name)
    physical = _stamped(f"{name}_staged", "v")
    with _writing(spark, physical):
        df.write.format("parquet").partitionBy(*partition_by).saveAsTable(physical)
        yield spark.table(physical)
    _drop_written(spark, physical)


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a row, as the bucketed write assigns it."""
    return F.pmod(F.hash(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")


def _write_part(spark: SparkSession, df: DataFrame, part: str, keys: Sequence[str], buckets: int, aligned: bool = False) -> dict[int, str]:
    """Write ``df`` as table ``part``, a folder per bucket; returns the folders of the buckets that have rows."""
    if not aligned:
        df = df.repartition(buckets, *[F.col(f"`{k}`") for k in keys])
    writer = df.withColumn(BUCKET, bucket_of(keys, buckets)).write.format("parquet").option("parquet.bloom.filter.adaptive.enabled", "true")
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.partitionBy(BUCKET).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(part)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(part)}").where("col_name = 'Location'").first()["data_type"]
    written = (r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {_quote(part)}").collect())
    return {int(bucket): f"{location}/{BUCKET}={bucket}" for bucket in written}


def _folders(spark: SparkSession, physical: str) -> dict[int, str]:
    """The folder of each bucket of a version that has rows."""
    folders = {unquote(file.rpartition("/")[0]) for file in spark.table(physical).inputFiles()}
    return {int(folder.rpartition("=")[2]): folder for folder in folders}


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    aligned: bool = False,
    replaced: Collection[int] | None = None,
) -> KeyedTable:
    """Write ``df`` as a new version of keyed table ``name`` and point the name at it.

    Unless the rows are already ``aligned`` with the buckets, they are shuffled
    so that each task writes one bucket, and a bucket is one file.

    ``replaced`` names the buckets that ``df`` holds anew; all others stay in
    the files that the current version has.  Without it ``df`` is the whole
    table.  If the write fails, its partial output is dropped and the
    published table is unchanged.
    """
    _ensure_database(spark, name)
    part = _stamped(name, "p")
    with _writing(spark, part):
        folders = _write_part(spark, df, part, keys, buckets, aligned)
        parts = {part}
        if replaced is not None:
            current = table_info(spark, name)
            kept = {b: folder for b, folder in _folders(spark, current.physical).items() if b not in replaced}
            folders |= kept
            before = _properties(spark, current.physical)[PROP_PARTS].split(",")
            parts |= {p for p in before if any(f"/{p.rpartition('.')[2]}/" in folder for folder in kept.values())}
        return _publish_folders(spark, name, part, folders, parts, keys, buckets)


def _publish_folders(
    spark: SparkSession, name: str, like: str, folders: dict[int, str], parts: Collection[str], keys: Sequence[str], buckets: int
) -> KeyedTable:
    """A new version of ``name`` with the columns of table ``like``, made of written folders that belong to ``parts``."""
    version = _stamped(name, "v")
    columns = [c for c in spark.table(like).columns if c != BUCKET]
    location = f"{spark.catalog.getDatabase(_split(name)[0]).locationUri}/{_split(version)[1]}"
    spark.sql(f"CREATE TABLE {_quote(version)} LIKE {_quote(like)} LOCATION '{location}'")
    if folders:
        added = " ".join(f"PARTITION ({BUCKET} = {b}) LOCATION '{folder}'" for b, folder in sorted(folders.items()))
        spark.sql(f"ALTER TABLE {_quote(version)} ADD {added}")
    properties = {PROP_KEYS: ",".join(keys), PROP_BUCKETS: str(buckets), PROP_PARTS: ",".join(sorted(parts))}
    _show(spark, name, version, columns, properties)
    _expire_if_due(spark, name)
    return KeyedTable(name, tuple(keys), buckets, version)


def stored_rows(spark: SparkSession, info: KeyedTable, buckets: Collection[int] | None = None) -> DataFrame:
    """The rows of a version, of certain buckets only if they are given."""
    rows = spark.table(info.physical)
    if buckets is not None:
        rows = rows.where(F.col(BUCKET).isin(*buckets))
    return rows.drop(BUCKET)


def read_keyed_table(spark: SparkSession, name: str) -> DataFrame:
    """Current rows of a keyed table, keys marked non-nullable."""
    info = table_info(spark, name)
    if info is None:
        raise ValueError(f"no keyed table {name}")
    return require_keys(stored_rows(spark, info), list(info.keys))


def lookup(spark: SparkSession, name: str, wanted: DataFrame) -> DataFrame:
    """The stored rows of keyed table ``name`` whose keys are in ``wanted``, reading only the buckets that can hold them."""
    info = table_info(spark, name)
    if info is None:
        raise ValueError(f"no keyed table {name}")
    keys = list(info.keys)
    types = spark.table(info.physical).schema
    wanted = wanted.select(*[F.col(f"`{k}`").cast(types[k].dataType).alias(k) for k in keys]).na.drop().distinct()
    few = wanted.select(*keys, bucket_of(keys, info.buckets).alias(BUCKET)).limit(LOOKUP_KEYS + 1).collect()
    if len(few) > LOOKUP_KEYS:
        buckets = [r[0] for r in wanted.select(bucket_of(keys, info.buckets)).distinct().collect()]
        return stored_rows(spark, info, buckets).join(wanted, keys, "left_semi")
    rows = stored_rows(spark, info, sorted({r[BUCKET] for r in few}))
    for key in keys:
        rows = rows.where(F.col(f"`{key}`").isin(*{r[key] for r in few}))
    return rows if len(keys) == 1 else rows.join(F.broadcast(wanted), keys, "left_semi")


def versions(spark: SparkSession, name: str) -> list[dict]:
    """The versions of a table that the catalog knows, oldest first: table, published (epoch seconds), current, parts."""
    database, table = _split(name)
    current = _properties(spark, name).get(PROP_PHYSICAL) if spark.catalog.tableExists(name) else None
    found = []
    for row in spark.sql(f"SHOW TABLES IN `{database}` LIKE '{table}__v*'").collect():
        version = f"{database}.{row['tableName']}"
        properties = _properties(spark, version)
        if PROP_PUBLISHED in properties:
            parts = properties[PROP_PARTS].split(",")
            found.append({"table": version, "published": int(properties[PROP_PUBLISHED]), "current": version == current, "parts": parts})
    return sorted(found, key=lambda v: (v["current"], v["published"], v["table"]))


def _expire_if_due(spark: SparkSession, name: str) -> None:
    """Expire versions once the oldest, by the time in its name, is past keeping."""
    database, table = _split(name)
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{database}` LIKE '{table}__v*'").collect()]
    if min(names) < f"{table}__v{time.strftime(STAMP, time.gmtime(time.time() - KEEP_SECONDS))}":
        expire_versions(spark, name)


def expire_versions(spark: SparkSession, name: str, keep_seconds: float = KEEP_SECONDS) -> list[str]:
    """Forget versions that were replaced more than ``keep_seconds`` ago, and remove files that only they used.

    Publishing a table does so when it is due.  Only files that this process has
    written are removed.  Parts that earlier processes left, unused by now or
    never published because the write was stopped, are returned: their owner
    decides, and removes them with ``DROP TABLE``.
    """
    known = versions(spark, name)
    # A version is replaced when the next one is published.
    replaced = [later["published"] for later in known[1:]]
    old = [v for v, since in zip(known, replaced, strict=False) if since <= time.time() - keep_seconds]
    used = {part for v in known if v not in old for part in v["parts"]}
    for version in old:
        if version["table"] not in version["parts"]:  # it has no files of its own
            spark.sql(f"DROP TABLE IF EXISTS {_quote(version['table'])}")
    database, table = _split(name)
    unused = {part for v in old for part in v["parts"]} - used
    unused |= {f"{database}.{r['tableName']}" for r in spark.sql(f"SHOW TABLES IN `{database}` LIKE '{table}__p*'").collect()} - used
    for part in unused & _written:
        _drop_written(spark, part)
    return sorted(part for part in unused if spark.catalog.tableExists(part))


def drop_keyed_table(spark: SparkSession, name: str) -> None:
    """Drop a keyed table's name, if it exists; its versions expire at once."""
    if table_info(spark, name) is not None:
        spark.sql(f"DROP VIEW IF EXISTS {_quote(name)}")
        for version in versions(spark, name):
            spark.sql(f"DROP TABLE IF EXISTS {_quote(version['table'])}")
        expire_versions(spark, name)


def prepare_keyed(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str] = ()) -> DataFrame:
    """Lower-case names, put keys first, fail on NULL keys and keep one row per key."""
    df = lowercase_columns(df)
    keys = [k.lower() for k in keys]
    order = [c.lower() for c in order_columns]
    rest = [c for c in df.columns if c not in keys]
    df = require_keys(df.select(*[F.col(f"`{c}`") for c in keys + rest]), keys)
    return latest_per_key(df, keys, order)


def create_keyed_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    override: bool = True,
    lowercase: bool = True,
) -> KeyedTable:
    """Create a keyed table from ``df``, in place of an existing one; without ``override`` that is kept.

    Keys are marked non-null (a NULL key fails the write) and come first.
    """
    existing = table_info(spark, name)
    if existing is not None and not override:
        log.info("keyed table %s exists and is kept", name)
        return existing
    if lowercase:
        df = lowercase_columns(df)
        keys = [k.lower() for k in keys]
    rest = [c for c in df.columns if c not in keys]
    df = require_keys(df.select(*[F.col(f"`{c}`") for c in list(keys) + rest]), list(keys))
    return publish(spark, df, name, list(keys), buckets)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    name: str,
    order_columns: Sequence[str] = (),
    deduplicate: bool = True,
    deleted: str | None = None,
) -> KeyedTable:
    """Insert new keys and overwrite known keys of keyed table ``name``; keep other rows.

    The batch's names are lower-cased and, unless the caller already holds one
    row per key (``deduplicate=False``), it is reduced to one row per key.  A
    NULL key fails the upsert before anything is published.  Where the boolean
    column ``deleted`` of the batch is true, the key's row is removed instead.

    Only buckets with a key of the batch are read and written; a batch without
    rows writes nothing.
    """
    info = table_info(spark, name)
    if info is None:
        raise ValueError(f"no keyed table {name} to upsert into")
    changes = _changes(spark, batch, info, order_columns, deduplicate, deleted)
    part = _stamped(f"{name}_staged", "p")
    # Staged in the table's own buckets: their folders tell which ones change, and the join shuffles neither side.
    with _writing(spark, part):
        touched = _write_part(spark, changes, part, info.keys, info.buckets)
        if touched:
            rows = _merged(stored_rows(spark, info, touched), spark.table(part).drop(BUCKET), info, deleted)
            info = publish(spark, rows, name, list(info.keys), info.buckets, aligned=True, replaced=touched)
    _drop_written(spark, part)
    return info


def _changes(spark: SparkSession, batch: DataFrame, info: KeyedTable, order_columns, deduplicate: bool, deleted: str | None = None) -> DataFrame:
    """The batch checked against the stored table, with one row per key."""
    batch = lowercase_columns(batch)
    target_types = {f.name: f.dataType for f in stored_rows(spark, info).schema.fields}
    fields = [f for f in batch.schema.fields if f.name != deleted]
    unknown = [f.name for f in fields if f.name not in target_types]
    if unknown:
        raise ValueError(f"batch columns {unknown} are not in {info.name}")
    changed = [f.name for f in fields if f.dataType != target_types[f.name]]
    if changed:
        raise ValueError(f"batch columns {changed} differ in type from {info.name}")
    missing_keys = [k for k in info.keys if k not in batch.columns]
    if missing_keys:
        raise ValueError(f"batch lacks key columns {missing_keys} of {info.name}")
    return prepare_keyed(batch, info.keys, order_columns) if deduplicate else require_keys(batch, list(info.keys))


def upsert_rows(
    spark: SparkSession, batch: DataFrame, info: KeyedTable, order_columns: Sequence[str] = (), deduplicate: bool = True
) -> DataFrame:
    """All rows of keyed table ``info`` after upserting ``batch``, not yet written.

    The stored side is read bucket by bucket and only the batch is shuffled,
    into the table's bucket layout, whatever the session's number of shuffle
    partitions.
    """
    winners = _changes(spark, batch, info, order_columns, deduplicate)
    return _merged(stored_rows(spark, info), winners.repartition(info.buckets, *[F.col(f"`{k}`") for k in info.keys]), info)


def _merged(stored: DataFrame, changes: DataFrame, info: KeyedTable, deleted: str | None = None) -> DataFrame:
    """One full outer join on the keys, both sides in the table's buckets, so each output task holds the rows of one."""
    keys = list(info.keys)
    joined = stored.alias("t").join(changes.withColumn(MARKER, F.lit(True)).alias("b"), keys, "full")
    if deleted is not None:
        joined = joined.where(~F.coalesce(F.col(f"b.`{deleted}`"), F.lit(False)))
    from_batch = F.coalesce(F.col(f"b.{MARKER}"), F.lit(False))
    cols = []
    for c in stored.columns:
        if c in keys:
            cols.append(F.col(f"`{c}`"))
        elif c in changes.columns:
            cols.append(F.when(from_batch, F.col(f"b.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c))
        else:
            cols.append(F.col(f"t.`{c}`").alias(c))
    return joined.select(*cols)


def table_layout(spark: SparkSession, name: str) -> DataFrame:
    """Rows and files per bucket of a keyed table, with each bucket's share of all rows.

    A bucket far above ``1 / buckets`` of the rows marks
    a hot key range that one task will carry in every merge.
    """
    info = table_info(spark, name)
    if info is None:
        raise ValueError(f"no keyed table {name}")
    stored = spark.table(info.physical)
    per_bucket = stored.select(F.col(BUCKET).alias("bucket"), F.input_file_name().alias("file")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files")
    )
    buckets = spark.range(info.buckets).select(F.col("id").cast("int").alias("bucket"))
    total = F.sum("rows").over(Window.partitionBy())
    return (
        buckets.join(F.broadcast(per_bucket), "bucket", "left")
        .select(
            F.lit(name).alias("table_name"),
            F.lit(info.physical).alias("physical_table"),
            F.lit(",".join(info.keys)).alias("key_columns"),
            "bucket",
            F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
            F.coalesce("files", F.lit(0).cast("long")).alias("files"),
        )
        .withColumn("share", F.col("rows") / total)
    )
