"""Finds benchmark passages in training documents by spaced-seed hashing.

A seed is a window of words of which a mask compares four and ignores the rest,
so replaced words at ignored positions leave the seed's hash unchanged.  The
hashes of all benchmark windows are joined with those of all document windows;
around each hit the whole benchmark item is laid over the document at that
offset and compared, once word by word and once with words inserted or dropped.

Everything is a column expression: the document's windows are exploded and
hashed in generated code and dropped at once unless the benchmark has the hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.texts import small_or_shuffled, table

#: Word positions that each mask compares. However the replaced words lie, an item of SPACED_WORDS words or more of which
#: 60 % are left has a window in which one of the masks is whole; so have 13 words left of 20.
MASKS = (
    (0, 1, 2, 3),
    (0, 1, 2, 4),
    (0, 1, 2, 5),
    (0, 1, 2, 6),
    (0, 1, 3, 4),
    (0, 1, 3, 5),
    (0, 1, 3, 6),
    (0, 1, 3, 7),
    (0, 1, 4, 5),
    (0, 1, 6, 7),
    (0, 2, 3, 4),
    (0, 2, 3, 5),
    (0, 2, 4, 5),
    (0, 3, 4, 5),
)
#: Shorter items must stand in the document word for word: three words of five are no sign of a quote.
SPACED_WORDS = 6
MIN_SHARE = 0.6
#: A part of an item counts as quoted when this many of so many successive words agree.
QUOTED_WORDS, QUOTE_SPAN = 13, 20
#: Above this many benchmark seeds (about 50 bytes each in memory) they are joined by a shuffle, not broadcast.
BROADCAST_SEEDS = 2_000_000
_BREAKS = r"[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    # Case and punctuation don't count; the split leaves an empty word at a text's edge, which is dropped.
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), _BREAKS, " ")), " ")


def _seeds(rows: DataFrame, words: str, masks: tuple[tuple[int, ...], ...], *keep: str) -> DataFrame:
    """One row per window and mask: the columns ``keep``, ``words``, the window's position ``at`` and its ``seed``.

    The seed is null where the mask reaches beyond the text.
    """
    # The outer form keeps the planner from adding a filter that would split every text a second time.
    windows = rows.select(*keep, words, F.explode_outer(F.sequence(F.lit(0), F.size(words) - 1)).alias("at"))
    # Each word is hashed once with its place in the window; the masks only combine these hashes.
    places = range(max(map(max, masks)) + 1)
    word = [F.get(words, F.col("at") + k) for k in places]
    hashes = [F.when(word[k].isNotNull(), F.xxhash64(F.lit(k), word[k])).alias(f"hash_{k}") for k in places]
    seeds = [reduce(Column.bitwiseXOR, (F.col(f"hash_{k}") for k in mask)) for mask in masks]
    return windows.select(*keep, words, "at", *hashes).select(*keep, words, "at", F.explode(F.array(*seeds)).alias("seed"))


def _letters(words: Column) -> Column:
    """``words`` as a string with one character per word: its place in the item, so that edits of words are edits of letters."""
    code = lambda word: F.lpad(F.hex(F.array_position("item", word) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-32")


def benchmark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    min_share: float = MIN_SHARE,
    broadcast_seeds: int = BROADCAST_SEEDS,
) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, position, matched_words, item_words, share.

    An item is held when at least ``min_share`` of its words are left, where a
    replaced, inserted or dropped word costs one (an inserted or dropped one up
    to two, as it moves another out of the compared passage), or when 13 of 20
    successive words agree, whatever their share of the item.  Items of up to
    five words must be held whole.  Below a ``min_share`` of 0.6 some items are
    missed.

    ``position`` is the word at which the item begins, for its best alignment.
    Documents or items that are null, empty or without letters and digits match
    nothing; equal items are each reported; a document that quotes an item twice
    gets one row.  Without documents or items the result is empty.
    """
    bench = items.select("item_id", _words("text").alias("item")).where("item[0] <> ''").distinct()
    bench = bench.select("item_id", "item", F.size("item").alias("item_words"), F.xxhash64("item_id", "item").alias("item_key"))
    short = [r[0] for r in bench.where(F.col("item_words") < SPACED_WORDS).select("item_words").distinct().collect()]
    whole = {n: tuple(range(n)) for n in short}
    seeds = _seeds(bench.where(F.col("item_words") >= SPACED_WORDS), "item", MASKS, "item_key", "item_words")
    for n, mask in whole.items():
        seeds = seeds.union(_seeds(bench.where(F.col("item_words") == n), "item", (mask,), "item_key", "item_words"))
    seeds = seeds.where("seed is not null").select("item_key", "item_words", F.col("at").alias("item_at"), "seed")
    texts = docs.select("doc_id", _words("text").alias("words"))
    windows = _seeds(texts, "words", tuple(dict.fromkeys([*MASKS, *whole.values()])), "doc_id")
    position = (F.col("at") - F.col("item_at")).alias("position")
    if seeds.count() <= broadcast_seeds:
        hits = windows.join(F.broadcast(seeds), "seed").select("doc_id", "item_key", "item_words", "words", position)
        bench = F.broadcast(bench)
    else:
        # Windows are shuffled without the texts, which only the documents with hits then bring along.
        found = windows.drop("words").join(seeds, "seed").select("doc_id", "item_key", "item_words", position).distinct()
        hits = found.join(texts, "doc_id")
    before = F.least("position", F.lit(0))  # minus the item's words that would stand before the document's first
    hits = hits.select(
        "doc_id",
        "item_key",
        "position",
        # Only the passage under the item goes on.
        F.slice("words", F.col("position") - before + 1, F.col("item_words") + before).alias("passage"),
    )
    # Each alignment is verified once. As this comes before the word comparison, whose lambdas are not compiled,
    # windows, hashes and join stay one compiled stage in which no document is copied per window.
    hits = hits.dropDuplicates(["doc_id", "item_key", "position"]).join(bench.drop("item_words"), "item_key")
    agree = F.zip_with(
        F.slice("item", 1 - before, F.size("item")),
        "passage",
        lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)),
    )
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda total, x: total + x)
    quoted = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size("agree") - QUOTE_SPAN + 1, F.lit(1))),
        lambda start: total(F.slice("agree", start, QUOTE_SPAN)) >= QUOTED_WORDS,
    )
    counted = hits.select(
        "doc_id",
        "item_id",
        "position",
        agree.alias("agree"),
        F.size("item").alias("item_words"),
        (F.size("item") - F.levenshtein(_letters(F.col("item")), _letters(F.col("passage")))).alias("matched_words"),
    ).where((F.col("matched_words") >= min_share * F.col("item_words")) | quoted)
    best = F.max(F.struct("matched_words", (-F.col("position")).alias("back"), "item_words"))
    return counted.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id",
        "item_id",
        (-F.col("best.back")).alias("position"),
        "best.matched_words",
        "best.item_words",
        (F.col("best.matched_words") / F.col("best.item_words")).alias("share"),
    )


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` less those that hold a benchmark item, all columns kept."""
    found = benchmark_overlaps(docs, items).select("doc_id").distinct()
    return docs.join(small_or_shuffled(found), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the item."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
