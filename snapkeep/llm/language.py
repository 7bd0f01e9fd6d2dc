"""Language identification with string kernels.

Two texts are as similar as the number of character n-grams (one to three
characters, each counted once) that both contain: a blended-spectrum presence
kernel, scaled by the number of n-grams of each.  Comparing with all training
texts would not scale, so a few landmark texts stand for them (Nyström): a text
becomes the vector of its kernel values with the landmarks, whitened by their
own kernel matrix.  On these vectors one ridge regression per language is
fitted against all others.  Scoring multiplies batches of presence rows with the
landmarks' matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.texts import saved, table, text_pieces
from snapkeep.llm.toxicity import held_out

#: About how many documents per language train the model, chosen by a hash of their id.
TRAINING_DOCUMENTS = 400
LANDMARKS = 24
RIDGE = 0.01
_BUCKETS = 1 << 18
_ROWS = 256
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)


@dataclass
class Model:
    languages: list[str]
    column: np.ndarray  # of each n-gram bucket in the landmarks' matrix, -1 if no landmark has it
    landmarks: np.ndarray  # n-grams by landmarks, 1 where the landmark has the n-gram
    weights: np.ndarray  # landmarks by languages


def _buckets(codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of one to three characters: the rows they are in and their hash buckets."""
    rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    mixed = np.zeros(len(codes), np.uint64)
    for n in range(3):
        if len(codes) <= n:
            return
        mixed = mixed[: len(codes) - n] + (codes[n:] + np.uint64(n + 1)) * _FACTORS[n]
        inside = rows[: len(rows) - n] == rows[n:]
        yield rows[n:][inside], ((mixed ^ (mixed >> np.uint64(15))) * np.uint64(0x2C1B3C6D) >> np.uint64(12)).astype(np.int64)[inside] & (_BUCKETS - 1)


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of the texts, and the end of each row."""
    texts = [data[a:b].tobytes().decode("utf-8", "replace").lower() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64), np.cumsum([len(t) for t in texts])


def _presence(codes: np.ndarray, ends: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    present = np.zeros((len(ends), width + 1), np.float32)
    for rows, buckets in _buckets(codes, ends):
        present[rows, column[buckets]] = 1  # those of no landmark fall into the last column
    return present[:, :width]


def _kernel(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(present.sum(1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(0), 1))[None, :]
    return (present @ landmarks) / sizes


def _texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return _codes(np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw]))))


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS) -> Model:
    """A model of a bounded list of texts, of which the first ``landmarks`` of each language are the landmarks."""
    names = sorted(set(languages))
    chosen = [i for name in names for i in [k for k, x in enumerate(languages) if x == name][:landmarks]]
    codes, ends = _texts([texts[i] for i in chosen])
    used = np.unique(np.concatenate([b for _, b in _buckets(codes, ends)] or [np.zeros(0, np.int64)]))
    column = np.full(_BUCKETS, -1, np.int32)
    column[used] = np.arange(len(used))
    marks = np.ascontiguousarray(_presence(codes, ends, column, len(used)).T)
    values, vectors = np.linalg.eigh(_kernel(marks.T, marks).astype(float))
    kept = values > 1e-6 * max(values.max(), 1e-12)
    whitened = vectors[:, kept] / np.sqrt(values[kept])
    features = np.vstack([
        _kernel(_presence(*_texts(texts[i:i + _ROWS]), column, len(used)), marks) @ whitened for i in range(0, len(texts), _ROWS)
    ])
    targets = np.array([[x == name for name in names] for x in languages], float)
    # Languages count alike, whatever their share of the texts.
    balance = (1 / targets.sum(0))[targets.argmax(1)][:, None]
    inner = np.linalg.solve((features * balance).T @ features + RIDGE * np.eye(features.shape[1]) / 10, (features * balance).T @ targets)
    return Model(names, column, marks, (whitened @ inner).astype(np.float32))


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """A model from rows of doc_id, text and lang; None without any. Rows without a text or language are ignored."""
    docs = docs.where("lang is not null and text is not null")
    sizes = docs.groupBy("lang").count().withColumn("take", F.ceil(1_000_000 * documents / F.col("count")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = saved(docs.join(F.broadcast(sizes), "lang").where(place < F.col("take")).select("doc_id", "text", "lang"))
    rows = sample.orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part, data, offsets in text_pieces(batches, 1):
            found, scores = [], []
            for i in range(0, len(offsets) - 1, _ROWS):
                bounds = offsets[i:i + _ROWS + 1]
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                if own is None:
                    best, values = np.zeros(len(texts), int), np.zeros(len(texts))
                else:
                    fitted = _kernel(_presence(*_codes(data, bounds), own.column, len(own.landmarks)), own.landmarks) @ own.weights
                    best, values = fitted.argmax(1), np.clip(fitted.max(1), 0, 1)
                for text, k, value in zip(texts, best, values, strict=True):
                    sure = own is not None and any(map(str.isalpha, text))
                    found.append(own.languages[k] if sure else "und")
                    scores.append(float(value) if sure else 0.0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language, by a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    return languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
