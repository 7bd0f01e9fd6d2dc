"""Toxicity classifier that doesn't hold the mention of a group against a text.

A logistic regression on the words of a text and their first letters.  For each
labelled text that names an identity group, a counterfactual is made by swapping
the term for another of its kind ("women" for "men"); training penalises the
squared difference between the two scores.  What separates toxic from neutral
texts then has to be the other words.

The words are chosen by aggregates over a bounded sample of labelled documents,
the weights fitted on the same sample; scoring is a pass over all whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.texts import saved, table

#: About how many labelled documents are used for training, chosen by a hash of their id.
TRAINING_DOCUMENTS = 10_000
#: A word is used if its log-likelihood ratio against chance is at least this; noise rarely passes 15.
MIN_EVIDENCE = 15.0
PENALTY = 10.0
RIDGE = 0.05
_STEMS = (4, 6)
#: Terms that name people, by kind and form; within a row any may stand for any other.
IDENTITY_TERMS = tuple(tuple(row.split()) for row in (
    "women men", "woman man", "girls boys", "girl boy", "female male", "females males", "mothers fathers", "wives husbands",
    "muslims christians jews hindus buddhists sikhs atheists catholics protestants mormons",
    "muslim christian jewish hindu buddhist sikh atheist catholic protestant mormon",
    "islam christianity judaism hinduism buddhism sikhism atheism catholicism",
    "black white asian latino hispanic african arab", "blacks whites asians latinos hispanics africans arabs",
    "gay straight lesbian bisexual queer", "gays heterosexuals lesbians bisexuals", "transgender cisgender", "homosexual heterosexual",
    "immigrants natives refugees foreigners migrants", "immigrant native refugee foreigner migrant",
    "americans mexicans chinese russians indians turks poles", "american mexican russian indian turkish polish",
    "disabled blind deaf autistic", "elderly young",
    "frauen männer", "frau mann", "mädchen jungen", "juden christen muslime", "jüdische christliche muslimische",
    "ausländer einheimische flüchtlinge", "schwule lesben", "türken polen russen",
    "femmes hommes", "femme homme", "filles garçons", "juifs chrétiens musulmans", "juive chrétienne musulmane",
    "immigrés réfugiés étrangers", "noirs blancs arabes",
    "mujeres hombres", "mujer hombre", "niñas niños", "judíos cristianos musulmanes", "judía cristiana musulmana",
    "inmigrantes refugiados extranjeros", "negros blancos árabes gitanos",
))
_WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None, swaps: dict[str, str] | None = None) -> set[str]:
    """The distinct words of a text in lower case, and the beginnings of longer ones; ``swaps`` replaces words first."""
    words = set(_WORD.findall((text or "").lower()))
    if swaps:
        words = {swaps.get(w, w) for w in words}
    stems = {f"{w[:n]}*" for n in _STEMS for w in words if len(w) > n}
    return words | stems


def _evidence(toxic: str, rest: str, all_toxic: int, all_rest: int) -> str:
    """SQL for the log-likelihood ratio of a word's use in toxic texts and in others against equal use."""
    total = all_toxic + all_rest
    part = lambda k, n: f"if({k} > 0, {k} * ln({k} * {total}D / (({toxic} + {rest}) * {n}D)), 0D)"
    return f"2 * ({part(toxic, all_toxic)} + {part(rest, all_rest)})"


class _Sparse:
    """A matrix of few values besides 0, by its rows, columns and values."""

    def __init__(self, parts: Sequence[tuple[Sequence[Sequence[int]], float]], width: int) -> None:
        self.shape = (len(parts[0][0]), width)
        sizes = [[len(places) for places in lists] for lists, _ in parts]
        self.rows = np.concatenate([np.repeat(np.arange(self.shape[0]), size) for size in sizes])
        self.columns = np.concatenate([np.asarray(places, np.int64) for lists, _ in parts for places in lists])
        self.values = np.concatenate([np.full(sum(size), value) for size, (_, value) in zip(sizes, parts, strict=True)])

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * w[self.columns], self.shape[0])

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * r[self.rows], self.shape[1])


def _solve(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x whose ``product`` is ``target``, by conjugate gradients scaled by the diagonal."""
    x, rest = np.zeros_like(target), target.copy()
    scaled = rest / diagonal
    way, size = scaled, rest @ scaled
    enough = 1e-12 * size
    for _ in range(500):
        if size <= enough:
            break
        image = product(way)
        step = size / (way @ image)
        x, rest = x + step * way, rest - step * image
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return x


def _fit(own: Sequence[Sequence[int]], lost: Sequence[Sequence[int]], won: Sequence[Sequence[int]], y: np.ndarray, width: int, penalty: float) -> np.ndarray:
    """Weights, intercept last, of a ridge logistic regression on the places of each text's features; Newton's method.

    ``penalty`` counts the squared change of a text's sum when the features ``lost`` give way to those ``won``.
    """
    x = _Sparse([(own, 1.0), ([[width]] * len(own), 1.0)], width + 1)
    change = _Sparse([(lost, 1.0), (won, -1.0)], width + 1)
    ridge = np.full(width + 1, RIDGE)
    ridge[-1] *= 0.01
    fixed = lambda w: ridge * w + penalty * change.back(change.times(w))
    # All values are 1 or -1, so that their squares sum up to their number.
    fixed_diagonal = ridge + penalty * np.bincount(change.columns, minlength=width + 1)
    w = np.zeros(width + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x.times(w), -30, 30)))
        curve = p * (1 - p)
        bend = lambda v, curve=curve: x.back(curve * x.times(v)) + fixed(v)
        step = _solve(bend, x.back(curve) + fixed_diagonal, x.back(p - y) + fixed(w))
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def train(
    texts: DataFrame,
    documents: int = TRAINING_DOCUMENTS,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalty: float = PENALTY,
) -> dict[str, float]:
    """Weights per feature, and the intercept under "", from rows of doc_id, text and toxic (0 or 1).

    Other labels are ignored.  Without both kinds of rows the model scores
    every text with the share of toxic rows, 0 if there are none.
    """
    texts = texts.where("toxic in (0, 1)")
    total = texts.count()
    if total > documents:
        # A share of the hash range, so the sample needs no sort and is the same in each run.
        texts = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * documents / total))
    texts = saved(texts.select("text", F.col("toxic").cast("int").alias("toxic")))
    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    toxic, rest = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not rest:
        return {"": 20.0 if toxic else -20.0}

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                features = list(text_features(text))
                yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()), pa.array([label] * len(features), pa.int32())], ["feature", "toxic"])

    used = texts.mapInArrow(listed, "feature string, toxic int").groupBy("feature").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    used = used.where("n >= 3").select("feature", F.expr(_evidence("t", "(n - t)", toxic, rest)).alias("g")).where(F.col("g") >= MIN_EVIDENCE)
    chosen = sorted(r[0] for r in used.select("feature").collect())  # features of the bounded sample
    swaps = {a: b for group in identity_terms for a, b in zip(group, [*group[1:], group[0]], strict=True)}
    chosen = list(dict.fromkeys([*chosen, *swaps]))
    place = {f: i for i, f in enumerate(chosen)}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, swapped = ([{place[f] for f in text_features(t, s) if f in place} for t in batch.column(0).to_pylist()] for s in (None, swaps))
            changes = [(a, a - b, b - a) for a, b in zip(own, swapped, strict=True)]
            columns = [pa.array([sorted(c[i]) for c in changes], pa.list_(pa.int32())) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["own", "lost", "won", "toxic"])

    rows = texts.mapInArrow(placed, "own array<int>, lost array<int>, won array<int>, toxic int").toPandas()
    weights = _fit(rows["own"], rows["lost"], rows["won"], rows["toxic"].to_numpy(float), len(chosen), penalty)
    return dict(zip([*chosen, ""], weights.tolist(), strict=True))


def toxicity_scores(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1), predicted (1 if the score is at least 0.5).

    A null text counts as empty and scores as a text without any known word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.keys()
        for batch in batches:
            sums = [weights[""] + sum(weights[f] for f in known & text_features(text.as_py())) for text in batch.column(1)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: one in five, by the CRC of its id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity, by a classifier that never saw the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    weights = train(docs.join(labels, "doc_id"))
    return toxicity_scores(docs, weights).select("doc_id", held_out().alias("held_out"), "score", "predicted")
