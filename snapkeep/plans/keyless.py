"""Tables without a key, loaded under a made one that keeps repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.operators.catalog import table_columns
from snapkeep.operators.columns import lowercase_columns
from snapkeep.operators.normalize import normalize_relational
from snapkeep.sinks import keyed
from snapkeep.sources.folder import SnapshotFolder

#: Copies of one row that a task writes out; more are spread over tasks.
COPIES_TOGETHER = 100_000


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all values of a row: equal for equal rows only, with NULL unlike an empty value."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        if not isinstance(field.dataType, T.BinaryType):
            c = c.cast("string").cast("binary")
        size = F.concat(F.octet_length(c).cast("string"), F.lit(":")).cast("binary")
        parts.append(F.when(c.isNull(), F.lit("-").cast("binary")).otherwise(F.concat(size, c)))
    return F.sha2(F.concat(*parts), 256)


def numbered_copies(df: DataFrame) -> DataFrame:
    """``df`` with ``row_id``, the digest of each row, and ``copy_no``, which numbers equal rows from 1.

    Equal rows are counted, in each task first, and written out again by their
    numbers, so a row that makes up much of the table is never gathered anywhere.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    counted = df.groupBy(row_digest(df).alias("row_id")).agg(F.any_value(row).alias("row"), F.count("*").alias("n"))
    few = counted.where(F.col("n") <= COPIES_TOGETHER).withColumn("done", F.lit(0).cast("long"))
    many = counted.where(F.col("n") > COPIES_TOGETHER)
    runs = many.withColumn("done", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES_TOGETHER)))).repartition("row_id", "done")
    last = F.least(F.col("n"), F.col("done") + COPIES_TOGETHER)
    return few.unionByName(runs).select("row_id", F.explode(F.sequence(F.col("done") + 1, last)).alias("copy_no"), "row.*")


def load_event_log_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """dw.event_log from the keyless shop.event_log, every repeated row kept under (row_id, copy_no)."""
    f = SnapshotFolder(spark, folder)
    rows = normalize_relational(numbered_copies(f.table("shop_event_log")), table_columns(f.catalog(), "shop.event_log"))
    return spark.table(keyed.publish(spark, lowercase_columns(rows), "dw.event_log", ["row_id", "copy_no"]).name)
