"""Exact deduplication of texts, with very frequent texts split off before the shuffle.

Texts are equal when they are identical after each run of white space became
one space.  Only digests and ids are shuffled, never texts:

1. A Misra-Gries pass (``freqItems``) finds the digests that may hold more than
   a share ``support`` of all rows; there are at most ``1 / support`` of them
   per merge, whatever the input.
2. One aggregate over those candidates verifies them: their exact row count and
   smallest id.  It is combined inside each task.
3. The verified winners are broadcast, and their rows get their answer on the
   map side.  All other digests hold few rows each and are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.llm.texts import saved, small_or_shuffled, table

SUPPORT = 0.001
_SPACES = r"[\x20\x09-\x0D]+"


def _digest(text_column: str) -> Column:
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), _SPACES, " "), 256)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the smallest id of each group of equal texts stays.  A null
    text counts as empty, so all null and empty texts form one group; a text of
    white space only is a single space, a group of its own.  A repeated id is
    kept once: of its rows in one group, all carry ``kept`` true.  An empty
    table gives no rows.
    """
    digests = saved(docs.select(F.col(id_column).alias("doc_id"), _digest(text_column).alias("digest")))
    candidates = digests.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    frequent = (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    # At most 1 / support digests per merged summary, so this broadcast has a fixed bound.
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.where(F.col("keep_id").isNull()).select(
        "doc_id",
        "digest",
        F.min("doc_id").over(group).alias("keep_id"),
        F.count("*").over(group).alias("group_size"),
    )
    hot = marked.where(F.col("keep_id").isNotNull()).select("doc_id", "digest", "keep_id", "group_size")
    return hot.unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept.

    The row with the smallest id stays, one without an id only if its text has
    no other.  Of rows that share id and text any one stays; rows that share
    only the id are judged each by its text.
    """
    pairs = duplicate_groups(docs).where("group_size > 1").groupBy("doc_id", "text_sha256")
    pairs = small_or_shuffled(pairs.agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("n > 1 or not kept"))
    same = lambda found: docs["doc_id"].eqNullSafe(found["doc_id"]) & (_digest("text") == found["text_sha256"])
    single = docs.join(pairs, same(pairs), "left_anti").select(docs.columns)
    repeated = pairs.where("kept")
    if repeated.isEmpty():
        return single
    rows = docs.join(repeated, same(repeated), "left_semi")
    rows = rows.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _digest("text").alias("sha256"))
    return single.unionByName(rows.dropDuplicates(["id", "sha256"]).select("row.*"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return duplicate_groups(table(spark, folder, "documents"))
