"""Token ids as files for training: Arrow IPC files of equally long sequences, readable in place.

Documents are tokenized in ascending order of id, an end id follows each, and
the ids of a file are cut into sequences of ``SEQUENCE`` ids.  A record batch
holds ``BATCH`` sequences as a fixed-size list, next to a mask of the same shape
that is false only for the padding at a file's end.  Position p of a file is
thus at a fixed place: a reader maps the file and slices, without copying.

The index, one row per document, is an ordinary table: file, offset, length.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapkeep.llm.byte_bpe import gathered
from snapkeep.llm.texts import saved, shared_folder, table, text_pieces

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 2048
BATCH = 256
REMEMBERED = 1_000_000
#: White space as the tokenizer sees it: Python's, less four separators that it takes for symbols.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
_ODD = "\x1c\x1d\x1e\x1f"
_END = ""  # stands for the end id among the words


class Words:
    """Encodes texts word by word, remembering words. The tokenizer drops white space and never joins words across it."""

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.uint16 if max(self.tokenizer.get_vocab_size(), end_id) < 1 << 16 else np.uint32
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {_END: 0}
        self.ids, self.ends = np.array([self.end_id], self.dtype), np.array([0, 1])

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        # Each id belongs to the word in which its characters are.
        at = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ends = np.concatenate((self.ends, len(self.ids) + np.searchsorted(at, starts[1:])))
        self.ids = np.concatenate((self.ids, np.array(found.ids, self.dtype)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the count of ids per text."""
        words, counts = [], []
        for text in texts:
            words += filter(None, _SPACES.split(text)) if any(c in text for c in _ODD) else text.split()
            words.append(_END)
            counts.append(len(words))
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            unknown = [words[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            at[new] = [self.known[word] for word in unknown]
        ids, sizes = gathered(self.ids, self.ends[at], self.ends[at + 1] - self.ends[at])
        return ids, np.diff(np.cumsum(sizes)[np.array(counts) - 1], prepend=0)


@lru_cache(1)
def _words(definition: str, end_id: int) -> Words:
    return Words(definition, end_id)


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


class _File:
    """An Arrow file to which ids are appended."""

    def __init__(self, uri: str, dtype: type):
        self.uri, self.dtype, self.length, self.waiting, self.held = uri, dtype, 0, [], 0
        shape = lambda kind: pa.list_(kind, SEQUENCE)
        self.schema = pa.schema([("ids", shape(pa.from_numpy_dtype(dtype))), ("mask", shape(pa.bool_()))])
        system, path = _opened(uri)
        self.stream = system.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.stream, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.length += len(ids)
        if self.held >= SEQUENCE * BATCH:
            self._write(self.held - self.held % (SEQUENCE * BATCH))

    def _write(self, size: int) -> None:
        ids = np.concatenate(self.waiting)
        self.waiting, self.held = [ids[size:]], max(0, len(ids) - size)
        for i in range(0, min(size, len(ids)), SEQUENCE * BATCH):
            part = ids[i:min(i + SEQUENCE * BATCH, size)]
            padding = -len(part) % SEQUENCE
            mask = np.arange(len(part) + padding) < len(part)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (np.pad(part, (0, padding)), mask)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        self.writer.close()
        self.stream.close()


class TokenFile:
    """Reads slices of a token file by position."""

    def __init__(self, uri: str):
        system, path = _opened(uri)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.number, self.batch = -1, np.zeros(0)

    def _batch(self, number: int) -> np.ndarray:
        """All ids of a batch. The last one is kept, as documents in a row mostly share it."""
        if number != self.number:
            self.number, self.batch = number, self.reader.get_batch(number).column("ids").flatten().to_numpy()
        return self.batch

    def ids(self, start: int, size: int) -> np.ndarray:
        """``size`` ids from position ``start`` on; within one batch this is a view of the file."""
        whole = SEQUENCE * BATCH
        parts = [
            self._batch(k)[max(0, start - k * whole):start + size - k * whole]
            for k in range(start // whole, (start + size - 1) // whole + 1)
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of all texts under ``folder`` and returns the index: doc_id, file, start_in_file, n_tokens, start.

    ``tokenizer`` is the path of a tokenizer definition whose words are split at
    white space.  A null or empty text is its end id alone.  ``start`` counts
    the ids of all documents before, in ascending order of id.  A repeated task
    writes a file of its own, and the index names one file per document.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    _opened(folder)[0].create_dir(_opened(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, out, rows = _words(definition.value, end_id), None, []
        for part, data, offsets in text_pieces(batches, 1):
            out = out or _File(f"{folder}/{uuid.uuid4().hex}.arrow", words.dtype)
            ids, sizes = words.encode([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            starts = out.length + np.cumsum(sizes) - sizes
            out.append(ids)
            columns = [part.column(0), pa.array([out.uri] * len(sizes)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
            rows.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "start_in_file", "n_tokens"]))
        if out:
            out.close()
        yield from rows  # only of a finished file

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = saved(ordered.mapInArrow(write, f"doc_id {kind}, file string, start_in_file long, n_tokens long"))
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "file").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def read_checksums(index: DataFrame) -> DataFrame:
    """The index with ``ids_crc32``: the CRC of each document's ids, read back from its file as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start_in_file", "n_tokens")), strict=True):
                if uri != name:
                    name, file = uri, TokenFile(uri)
                sums.append(zlib.crc32(file.ids(start, size).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files in the shared folder, and returns what they hold per document."""
    target = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    index = write_token_files(table(spark, folder, "documents"), target, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_checksums(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file")
