"""Texts of Arrow batches as flat numpy arrays, in pieces of bounded size, and the session's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 2_000_000
#: Bytes that Spark hands to a Python task at once, where long texts would make batches of many rows large.
BATCH_BYTES = "8m"
#: Up to this many rows of ids, with a digest at most, are sent to all tasks; about 100 bytes each.
SMALL_ROWS = 500_000
SHINGLE_WORDS = 5

# White space of the byte classes used for words: tab to carriage return, and space.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BYTE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which driver and executors share.

    Only a local session without one gets a new temporary folder; on a cluster
    ``spark.checkpoint.dir`` must name a shared one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, so that later steps neither recompute nor lose it.

    The files stay for as long as results may read them; the folder's owner clears it.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(ids: DataFrame) -> DataFrame:
    """``ids``, saved, to be joined with documents: by broadcast if they are few, so that the texts stay where they are."""
    ids = saved(ids)
    return F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after telling the session to hand rows to Python tasks in batches of at most ``BATCH_BYTES``."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def text_pieces(
    batches: Iterator[pa.RecordBatch], text: int, most: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into slices of about ``most`` text bytes: the slice, its UTF-8 bytes, and row offsets into them.

    ``text`` is the position of the text column; a null counts as an empty text.
    A single text longer than ``most`` makes a slice of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            part = batch.slice(first, last - first)
            data = b"".join(x for x in part.column(text).cast(pa.large_binary()).to_pylist() if x)
            offsets = np.concatenate(([0], ends[first:last] - before))
            yield part, np.frombuffer(data, np.uint8), offsets
            first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the white-space separated words with A-Z lower-cased, and word offsets per row."""
    word = ~_SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    start[edges] = word[edges]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    # A word's bytes are weighted by powers of an odd step; the white space after it adds nothing.
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _STEP, np.uint64))
    sums = np.add.reduceat(_BYTE[data[starts[0]:]] * powers[place], starts - starts[0])
    return mixed(sums), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its five-word shingles; a shorter text is one shingle, an empty one none."""
    words, bounds = word_hashes(data, offsets)
    last = len(words) - SHINGLE_WORDS + 1
    runs = sum((words[i:last + i] * _PLACE[i] for i in range(SHINGLE_WORDS)), np.uint64(0)) if last > 0 else words[:0]
    runs = mixed(runs)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mixed((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]
