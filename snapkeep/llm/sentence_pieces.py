"""SentencePiece encoding and decoding through a table of distinct words.

SentencePiece writes each space as a marker (U+2581) and puts one in front of
the text.  Where no piece of the model has a marker after another character, no
piece crosses from one marked word to the next, so a text's pieces are those of
its marked words, one after another.  Each task keeps a table of the distinct
marked words it has met.  A word is segmented once, when it is new; the ids of
a text are then read from the table by the places of its words.

The table belongs to a Python worker and is emptied when it is full.  Sharing
one table between tasks would shuffle every word of the corpus to save
segmenting its frequent words once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from snapkeep.llm.byte_bpe import gathered
from snapkeep.llm.texts import in_small_batches, table, text_pieces

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: Distinct marked words remembered per Python worker.
REMEMBERED = 100_000
_MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
_CROSSING = re.compile(f"[^{MARKER}]{MARKER}")


class PieceModel:
    """A SentencePiece model with the table of the words it has segmented."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        described = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = described.normalizer_spec
        #: Whether texts can be cut at markers; other models get whole texts.
        self.cuts = (
            rules.add_dummy_prefix
            and rules.escape_whitespaces
            and not (rules.remove_extra_whitespaces or rules.precompiled_charsmap or described.trainer_spec.treat_whitespace_as_suffix)
            and not any(_CROSSING.search(piece.piece) for piece in described.pieces)
        )
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def segment(self, tails: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a marker and each of ``tails``, segmented anew: their flat list and the count per tail."""
        found = self.library.encode(tails, num_threads=1)  # the library puts the marker in front, but not of nothing
        alone = [self.library.piece_to_id(MARKER)]
        found = [ids if tail else alone for tail, ids in zip(tails, found, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def _learn(self, words: list[str]) -> None:
        ids, sizes = self.segment([word[1:] for word in words])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, without control symbols, and the count of ids per text."""
        if not self.cuts:
            found = self.library.encode(texts, num_threads=1)
            return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)
        words, counts = [], []
        for text in texts:
            if text:
                words += _MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))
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
        return ids, np.diff(np.concatenate(([0], np.cumsum(sizes)))[counts], prepend=0)


@lru_cache(1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(path: str) -> bytes:
    """The model file's content, which is sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text", end: bool = True) -> DataFrame:
    """Token ids of whole texts: doc_id, token_ids array<int>, closed by the model's end id if ``end``.

    ``model`` is the path of a SentencePiece model.  A null or empty text has
    the end id alone; texts that look like control symbols are ordinary text.
    Repeated rows are encoded each, and an empty table gives no rows.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(content.value)
        for part, data, offsets in text_pieces(batches, 1):
            ids, sizes = pieces.encode([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            ends = np.cumsum(sizes)
            if end:
                ids = np.insert(ids, ends, pieces.library.eos_id())
                ends += np.arange(1, len(ends) + 1)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return in_small_batches(docs).select(id_column, text_column).mapInArrow(run, f"doc_id {kind}, token_ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The columns doc_id and token_ids of ``encoded`` with ``decoded``, the text that the library makes of the ids.

    It equals the text that was encoded, but for markers in that text, which become spaces.
    """
    content = encoded.sparkSession.sparkContext.broadcast(read_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_model(content.value).library
        for batch in batches:
            ids = batch.column("token_ids")
            texts = (library.decode(x.as_py()) if x.is_valid else None for x in ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its token count and the digests of its ids and of the text they decode to."""
    tokens = decode(encode(table(spark, folder, "documents"), default_model()), default_model())
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
