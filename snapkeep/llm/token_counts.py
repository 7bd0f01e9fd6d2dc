"""Exact token statistics of a corpus for every context limit, from one histogram.

Documents are counted by encoded length.  Suffix sums over the lengths then say,
for each length taken as the limit, how many documents are longer, how many
tokens are left when longer documents are cut there, and which share of the
documents fits whole.  Between two lengths the cut total grows by one token per
longer document, so the histogram answers any limit (``cut_at``) and any
quantile (``quantile``) without another look at the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.llm.byte_bpe import default_vocabulary, encode
from snapkeep.llm.texts import saved, table

_BLOCK = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct value of ``n_tokens``, ascending limits for context lengths.

    n_tokens, documents (of this length), longer (documents above it), tokens
    (of all documents up to it), cut_tokens (of all documents if cut at it),
    share_whole (of documents that fit).  Null lengths are ignored; an empty
    table gives no rows.
    """
    counts = lengths.where("n_tokens is not null").groupBy(F.col("n_tokens").cast("long").alias("n_tokens")).agg(F.count("*").alias("documents"))
    counts = saved(counts.withColumn("block", F.expr(f"n_tokens div {_BLOCK}")).withColumn("here", F.expr("n_tokens * documents")))
    # Sums within a block of lengths, plus the totals of the blocks around it: no task sorts all lengths.
    within = Window.partitionBy("block").orderBy("n_tokens")
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("here").alias("t"))
    order = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy("block")
    before = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0))
    blocks = blocks.select("block", before("d").alias("d"), before("t").alias("t"), F.sum("d").over(everything).alias("all"))
    summed = counts.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.col("all") - F.col("d") - F.sum("documents").over(within)).alias("longer"),
        (F.col("t") + F.sum("here").over(within)).alias("tokens"),
        "all",
    )
    cut = F.col("tokens") + F.col("longer") * F.col("n_tokens")
    return summed.select("n_tokens", "documents", "longer", "tokens", cut.alias("cut_tokens"), ((F.col("all") - F.col("longer")) / F.col("all")).alias("share_whole"))


def cut_at(histogram: DataFrame, limit: int) -> DataFrame:
    """The corpus's tokens if every document is cut at ``limit``, as a one-row table."""
    below = F.when(F.col("n_tokens") <= limit, F.col("tokens")).otherwise(0)
    over = F.when(F.col("n_tokens") > limit, F.col("documents")).otherwise(0)
    return histogram.agg((F.coalesce(F.max(below), F.lit(0)) + limit * F.coalesce(F.sum(over), F.lit(0))).alias("cut_tokens"))


def quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length within which at least ``share`` of the documents fit, as a one-row table."""
    return histogram.where(F.col("share_whole") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents in byte-level BPE tokens."""
    tokens = encode(table(spark, folder, "documents"), default_vocabulary())
    return length_histogram(tokens.select(F.size("token_ids").alias("n_tokens")))
