"""Document quality by hierarchical empirical Bayes: a text classifier, corrected by what its site is like.

1. Each document gets a few features, cut into levels: its shape (symbols,
   capitals, repeated words by length), and how much more its words are used in
   good documents than in bad ones.  Level counts of labelled documents give the
   evidence of a text: the log ratio of its levels' shares among good and bad.
2. Documents are summed up per host and per path below it.  A host's share of
   good documents is drawn toward the global one, a path's toward its host's,
   the more the fewer documents they have.  How much is learned from how far
   hosts differ (method of moments), so sparse sites follow the global prior.
3. A document's score is its evidence with the posterior of its path's other
   documents as the prior.

Words are counted in two halves of the labelled documents, and a document is
judged by the half that it isn't in, so that labels don't vouch for themselves.

All steps are aggregates with partial sums in each task; a host may hold any
share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.llm.texts import in_small_batches, saved, small_or_shuffled, table, text_pieces, word_hashes
from snapkeep.llm.toxicity import held_out

SYMBOL_EDGES = (0.001, 0.003, 0.01, 0.02, 0.04, 0.07, 0.12, 0.2)
CAPITAL_EDGES = (0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.6)
LENGTH_EDGES = (1, 5, 20, 50, 100, 200, 500, 2000)
REPEAT_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
WORD_EDGES = (-1.0, -0.5, -0.25, -0.1, -0.03, 0.03, 0.1, 0.25, 0.5, 1.0)
#: Text bytes worked on at once.
PIECE_BYTES = 500_000
#: Words are counted by this many bits of their hash, which bounds the model at any vocabulary.
WORD_BITS = 16
#: A word's use counts as if this many documents more held it, good and bad ones in proportion.
WORD_PRIOR = 5.0


def _level(value: Column, edges: tuple[float, ...]) -> Column:
    return sum(((value >= edge).cast("int") for edge in edges), F.lit(0))


def text_levels(text: Column) -> dict[str, tuple[Column, int]]:
    """The shape of a text: the level of each feature, and how many levels it has."""
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    repeated = 1 - F.size(F.array_distinct(words)) / F.size(words)
    steps = len(REPEAT_EDGES) + 1
    return {
        "symbols": (_level(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / size, SYMBOL_EDGES), len(SYMBOL_EDGES) + 1),
        "capitals": (_level(F.regexp_count(text, F.lit(r"\p{Lu}")) / size, CAPITAL_EDGES), len(CAPITAL_EDGES) + 1),
        # Long texts repeat more words by nature, so repetition is judged by length.
        "repeats": (_level(F.size(words), LENGTH_EDGES) * steps + _level(repeated, REPEAT_EDGES), (len(LENGTH_EDGES) + 1) * steps),
    }


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, whose first column is the text, with the row and the number of each distinct word."""
    for part, data, offsets in text_pieces(batches, 0, PIECE_BYTES):
        words, bounds = word_hashes(data, offsets)
        rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        pairs = np.unique(rows << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        yield part, pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)


def word_weights(labelled: DataFrame) -> np.ndarray:
    """Per half of the documents and word, the log ratio of its use in the other half's good and bad documents.

    ``labelled`` has the columns text, half and quality.  Words that the other
    half lacks weigh nothing, and so do all if it lacks good or bad documents.
    """
    shape = (2, 2, (1 << WORD_BITS) + 1)  # half, quality and word; the last place counts the documents

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for part, rows, words in _distinct_words(batches):
            half, quality = (part.column(i).to_numpy() for i in (1, 2))
            np.add.at(counts, (half[rows], quality[rows], words), 1)
            np.add.at(counts, (half, quality, -1), 1)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts.ravel()[places])], ["place", "n"])

    sums = labelled.select("text", "half", "quality").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(shape)
    counts.ravel()[sums["place"].to_numpy(np.int64)] = sums["n"]
    weights = np.zeros((2, 1 << WORD_BITS), np.float32)
    for half, (bad, good) in enumerate(counts[::-1]):
        if bad[-1] and good[-1]:
            prior = WORD_PRIOR / (bad[-1] + good[-1])
            weights[half] = np.log((good[:-1] / good[-1] + prior) / (bad[:-1] / bad[-1] + prior))
    return weights


def _with_word_score(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """``rows``, which begin with text and half, with the mean weight of their distinct words as ``words`` in place of the text."""
    schema = T.StructType(rows.schema.fields[1:]).add("words", "double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, word in _distinct_words(batches):
            sums = np.bincount(row, weights[part.column(1).to_numpy()[row], word], part.num_rows)
            means = sums / np.maximum(np.bincount(row, minlength=part.num_rows), 1)
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(means)], schema.names)

    return rows.mapInArrow(scored, schema)


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrunk(good: Column, n: Column, prior: Column, strength: float) -> Column:
    return (good + strength * prior) / (n + strength)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | None = None,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1), kept, text_score, host_quality, path_quality.

    ``labels`` holds doc_id and quality (1 good, 0 bad); labels that are null or
    of unknown documents are ignored.  ``host`` and ``path`` name a document's
    site and its part of the site; by default they are the columns source and
    lang.  A null host or path is a site of its own.  A null text counts as
    empty.  Without labels of both kinds every document scores 0.5 and is kept.
    """
    host = F.col("source") if host is None else host
    path = F.col("lang") if path is None else path
    features = text_levels(F.col("text"))
    levels = [level.alias(name) for name, (level, _) in features.items()]
    site = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for c, name in ((host, "host"), (path, "path"))]
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    texts = in_small_batches(docs).select(F.coalesce("text", F.lit("")).alias("text"), half, "doc_id", *site)
    texts = texts.join(small_or_shuffled(known), "doc_id", "left").select("text", "half", "doc_id", "host", "path", "quality")
    weights = word_weights(texts.where("quality is not null"))
    features["words"] = (_level(F.col("words"), WORD_EDGES), len(WORD_EDGES) + 1)
    rows = saved(_with_word_score(texts.select("*", *levels), weights).withColumn("words", features["words"][0]))

    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("level")) for name in features)))
    seen = rows.where("quality is not null").select("quality", pairs.alias("f")).groupBy("quality", "f.name", "f.level").count()
    counts = {(r["quality"], r["name"], r["level"]): r["count"] for r in seen.collect()}  # at most two per level
    n = [sum(v for (q, name, _), v in counts.items() if q == quality and name == "symbols") for quality in (0, 1)]
    if not all(n):
        return rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(True).alias("kept"), *(F.lit(0.5).alias(c) for c in _DETAILS))
    evidence = F.lit(0.0)
    for name, (_, size) in features.items():
        share = lambda quality, level: (counts.get((quality, name, level), 0) + 0.5) / (n[quality] + 0.5 * size)
        ratios = F.array(*(F.lit(math.log(share(1, level) / share(0, level))) for level in range(size)))
        evidence += F.get(ratios, F.col(name))
    overall = n[1] / sum(n)
    alone = 1 / (1 + F.exp(-(evidence + math.log(overall / (1 - overall)))))
    rows = rows.select("doc_id", "host", "path", evidence.alias("evidence"), alone.alias("text_score"), F.coalesce("quality", alone).alias("good"))

    paths = saved(rows.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    strengths = [_strength(hosts, overall), _strength(paths, overall)]
    sites = paths.select("host", "path", F.col("good").alias("path_good"), F.col("n").alias("path_n")).join(
        hosts.select("host", F.col("good").alias("host_good"), F.col("n").alias("host_n")), "host"
    )
    # A document doesn't count toward the prior that its own evidence is added to.
    others = lambda name: (F.col(f"{name}_good") - F.col("good"), F.col(f"{name}_n") - 1)
    scored = rows.join(sites, ["host", "path"]).withColumn("host_quality", _shrunk(*others("host"), F.lit(overall), strengths[0]))
    scored = scored.withColumn("path_quality", _shrunk(*others("path"), F.col("host_quality"), strengths[1]))
    scored = scored.withColumn("score", 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("path_quality"))))))
    scored = scored.withColumn("kept", F.col("score") >= threshold)
    return scored.select("doc_id", "score", "kept", *_DETAILS)


_DETAILS = ("text_score", "host_quality", "path_quality")


def _strength(sites: DataFrame, overall: float) -> float:
    """How many documents the prior counts for: few where sites differ much, many where they are alike."""
    share = F.col("good") / F.col("n")
    spread = sites.agg(F.sum(F.col("n") * (share - overall) ** 2) / F.sum("n"), F.count("*") / F.sum("n")).first()
    noise = overall * (1 - overall)
    between = (spread[0] or 0) - noise * (spread[1] or 0)
    return min(max(noise / between - 1, 1.0), 10_000.0) if between > 0 else 10_000.0


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` less those of poor quality, all columns kept."""
    rejected = quality_scores(docs, labels).where(~F.col("kept")).select("doc_id")
    return docs.join(small_or_shuffled(rejected), "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, and whether it is in the fifth whose labels weren't learned from."""
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(~held_out())
    return quality_scores(table(spark, folder, "documents"), labels).withColumn("held_out", held_out())
