"""Aligns the tokens of two tokenizers over a corpus, and counts which tokens stand for each other.

Texts are shuffled by their full text, so that each distinct text is tokenized
and aligned once, however many documents hold it; pair counts are weighted by
that number, and the measures are joined back to the documents by digest.

Both tokenizers cover the same bytes, a space and the text.  Where tokens of
both end, a group ends.  Two tokens are linked when they share a byte.  A pair
of ids counts how often it is linked in the whole corpus; a link is among the
best when no other pair of its second id counts more.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from snapkeep.llm.byte_bpe import gathered
from snapkeep.llm.sentence_pieces import MARKER, default_model, piece_model, read_model
from snapkeep.llm.texts import in_small_batches, saved, table, text_pieces

VOCABULARY = "byte_bpe_50k.json"
#: Bytes of text aligned at once, and tokens whose links are counted at once.
PIECE_BYTES, PIECE_TOKENS = 500_000, 500_000
#: Id pairs whose counts are sent to all tasks at once, at 17 bytes each; more are sent in several rounds.
BROADCAST_PAIRS = 2_000_000
#: Texts that make up more than this share of all documents, which are therefore at most its reciprocal, are joined by broadcast.
HOT_SHARE = 0.001
#: Distinct chunks of text remembered per Python worker, and how many new ones are tokenized as one text.
REMEMBERED, LINE = 100_000, 64
#: How byte-level tokenizers split texts before they merge.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SEPARATORS = (",", "|", ";")
_WIDE = re.compile(r"\s |^ ")
_CHUNK_ENDS = re.compile(r"(?<=\S) ")


class TokenBytes:
    """The bytes of all tokens of a vocabulary, one after another."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        return gathered(self.bytes, self.starts[ids], self.sizes[ids])[0].tobytes()


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Token bytes by id of a byte-level vocabulary, in which printable bytes stand for themselves and others for U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        tokens[i] = bytes(byte_of[c] for c in entry)
    return tokens


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE definition, without special tokens.

    Its pairs must be merged in the order of the ids they make, so that the ids
    serve as ranks, and it must split texts by the usual pattern.
    """
    described = json.loads(definition)
    vocabulary, splits = described["model"]["vocab"], described["pre_tokenizer"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in described["model"]["merges"])
    made = [vocabulary[left + right] for left, right in pairs]
    if made != sorted(made) or splits["type"] != "ByteLevel" or splits["add_prefix_space"] or not splits.get("use_regex", True):
        raise ValueError("not a byte-level tokenizer that merges in the order of its ids and splits by the usual pattern")
    special = {token["content"] for token in described["added_tokens"]}
    tokens = byte_level_tokens({entry: i for entry, i in vocabulary.items() if entry not in special})
    ranks = {token: i for i, token in enumerate(tokens) if token}
    return tiktoken.Encoding("first", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Token bytes of a SentencePiece model: markers are spaces, and byte pieces such as <0x0A> their byte."""
    entries = ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in entries]


@dataclass(frozen=True, eq=False)
class Pair:
    """The two tokenizers: contents of a byte-level tokenizer definition and of a SentencePiece model, and their token bytes."""

    definition: str
    model: bytes
    first: TokenBytes
    second: TokenBytes


def read_pair(definition: str, model: str) -> Pair:
    """The tokenizers in two files."""
    with open(definition, encoding="utf-8") as file:
        text = file.read()
    content = read_model(model)
    tokens = byte_level_tokens(json.loads(text)["model"]["vocab"]), piece_tokens(SentencePieceProcessor(model_proto=content))
    return Pair(text, content, *map(TokenBytes, tokens))


@lru_cache(1)
def _decimals(size: int) -> TokenBytes:
    """Each number below ``size`` in decimals, followed by each of the separators."""
    return TokenBytes([f"{i}{s}".encode() for i in range(size) for s in _SEPARATORS])


def distinct_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per distinct text, null counted as empty: text_id (its SHA-256 in hexadecimal), text, copies."""
    texts = docs.groupBy(F.coalesce(text_column, F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    return texts.select(F.sha2("text", 256).alias("text_id"), "text", "copies")


def _group_texts(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups of a run of texts, each written ``a1,a2|b1,b2;``: all bytes, and where each group ends in them."""
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    until_a, until_b = np.searchsorted(ends_a, common, "right"), np.searchsorted(ends_b, common, "right")
    items = np.zeros(len(a) + len(b), np.int64)
    items[np.arange(len(a)) + np.concatenate(([0], until_b))[group_a]] = 3 * a + (ends_a == common[group_a])
    items[np.arange(len(b)) + until_a[group_b]] = 3 * b + 2 * (ends_b == common[group_b])
    decimals = _decimals(max(int(a.max(initial=0)), int(b.max(initial=0)), (1 << 16) - 1) + 1)
    written, sizes = gathered(decimals.bytes, decimals.starts[items], decimals.sizes[items])
    return written, np.cumsum(sizes)[until_a + until_b - 1]


def _chunks(text: str) -> list[str]:
    return _CHUNK_ENDS.split(text) if _WIDE.search(text) else text.split(" ")


class _Aligner:
    """Aligns texts by way of a table of their distinct chunks, each tokenized and aligned once.

    A chunk begins at a space after something that isn't white space. Neither
    tokenizer has a token across such a place, so a group ends there. Chunks
    are kept without their first space, which all have.
    """

    def __init__(self, pair: Pair):
        self.pair = pair
        self.first, self.second = byte_level_encoding(pair.definition), piece_model(pair.model)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, bool)
        self.groups = np.zeros(0, np.int64)
        # Ids of both sides and the written groups of all chunks, each with the places where a chunk ends.
        self.parts = [(np.zeros(0, kind), np.zeros(1, np.int64)) for kind in (np.int32, np.int32, np.uint8)]

    def _tokens(self, chunks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of all chunks, those of chunks that can't be given back left out, and their count per chunk; for both sides."""
        first = [self.first.encode_ordinary(" " + chunk) for chunk in chunks]
        sizes = np.fromiter(map(len, first), np.int64, len(first))
        sides = (np.fromiter(chain.from_iterable(first), np.int64, int(sizes.sum())), sizes), self.second.segment(chunks)
        whole = np.ones(len(chunks), bool)
        for (ids, sizes), tokens in zip(sides, (self.pair.first, self.pair.second), strict=True):
            places = np.concatenate(([0], np.cumsum(sizes))).tolist()
            back = [tokens.joined(ids[x:y]) == (" " + c).encode() for x, y, c in zip(places[:-1], places[1:], chunks, strict=True)]
            whole &= np.array(back, bool)
        return ((ids[np.repeat(whole, sizes)], np.where(whole, sizes, 0)) for ids, sizes in sides)

    def _tokens_of_words(self, words: list[str], ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for chunks that can be put one after another, as none ends in white space or holds a marker."""
        lines = [" ".join(words[i:i + LINE]) for i in range(0, len(words), LINE)]
        for found, tokens in (
            ((self.first.encode_ordinary(" " + line) for line in lines), self.pair.first),
            (self.second.library.encode(lines, num_threads=1), self.pair.second),
        ):
            ids = np.fromiter(chain.from_iterable(found), np.int64)
            yield ids, np.diff(np.searchsorted(np.cumsum(tokens.sizes[ids]), ends, "right"), prepend=0)

    def _learn(self, chunks: list[str]) -> None:
        words = [c for c in chunks if c and not c[-1].isspace() and MARKER not in c] if self.second.cuts else []
        others = list(set(chunks).difference(words))
        chunks = words + others
        lengths = np.array([len(c.encode()) + 1 for c in chunks])
        sides = zip(self._tokens_of_words(words, np.cumsum(lengths[:len(words)])), self._tokens(others), strict=True)
        (a, sizes_a), (b, sizes_b) = (tuple(map(np.concatenate, zip(*side, strict=True))) for side in sides)
        ends_a, ends_b = np.cumsum(self.pair.first.sizes[a]), np.cumsum(self.pair.second.sizes[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        written, ends = _group_texts(a, b, ends_a, ends_b, common)
        groups_until = np.searchsorted(common, np.cumsum(np.where(sizes_a > 0, lengths, 0)), "right")
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks)), strict=True))
        self.whole = np.concatenate((self.whole, sizes_a > 0))
        self.groups = np.concatenate((self.groups, np.diff(groups_until, prepend=0)))
        new = (a, np.cumsum(sizes_a)), (b, np.cumsum(sizes_b)), (written, np.concatenate(([0], ends))[groups_until])
        self.parts = [
            (np.concatenate((old, more.astype(old.dtype))), np.concatenate((places, places[-1] + added)))
            for (old, places), (more, added) in zip(self.parts, new, strict=True)
        ]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Groups per text, and of the ids of both sides and the written groups a flat list with the places where texts end."""
        chunks, counts = [], []
        for text in texts:
            if text:
                chunks += _chunks(text) if self.second.cuts else [text]
            counts.append(len(chunks))
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        new = np.flatnonzero(at < 0)
        if len(new):
            unknown = [chunks[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            at[new] = [self.known[chunk] for chunk in unknown]
        # One chunk that can't be given back makes its text one without tokens.
        sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[counts], prepend=0)
        kept = sums(~self.whole[at]) == 0
        at = at[np.repeat(kept, np.diff(counts, prepend=0))]
        counts = np.cumsum(np.where(kept, np.diff(counts, prepend=0), 0))
        flat = []
        for values, places in self.parts:
            taken, sizes = gathered(values, places[at], places[at + 1] - places[at])
            flat.append((taken, np.concatenate(([0], np.concatenate(([0], np.cumsum(sizes)))[counts]))))
        return sums(self.groups[at]), flat


@lru_cache(1)
def _aligner(pair: Pair) -> _Aligner:
    return _Aligner(pair)


def align(texts: DataFrame, pair: Pair) -> DataFrame:
    """``text_id`` and ``copies`` of the distinct texts, with their tokens and groups.

    a_ids and b_ids array<int>; n_groups long; groups string, the ids of each
    group in order as ``a1,a2|b1;a3|b2,b3``.  An empty text has none, nor has
    one whose tokens don't give back a space and the text, as when it holds the
    marker that SentencePiece uses for spaces.
    """
    sent = texts.sparkSession.sparkContext.broadcast(pair)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(sent.value)
        for part, data, offsets in text_pieces(batches, 2, PIECE_BYTES):
            strings = [data[x:y].tobytes().decode() for x, y in zip(offsets[:-1], offsets[1:], strict=True)]
            n_groups, (*ids, (written, places)) = aligner.align(strings)
            content, places = written.tobytes().decode(), places.tolist()
            groups = [content[x:max(x, y - 1)] for x, y in zip(places[:-1], places[1:], strict=True)]  # less the last separator
            lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)) for values, ends in ids]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *lists, pa.array(n_groups), pa.array(groups, pa.string())],
                ["text_id", "copies", "a_ids", "b_ids", "n_groups", "groups"],
            )

    schema = "text_id string, copies long, a_ids array<int>, b_ids array<int>, n_groups long, groups string"
    return in_small_batches(texts).select("text_id", "copies", "text").mapInArrow(run, schema)


def _links(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of (text_id, copies, a_ids, b_ids) in pieces of bounded size: the rows, all links as one number each, and their rows."""
    for batch in batches:
        sizes = sum(np.diff(batch.column(i).offsets.to_numpy()).astype(np.int64) for i in (2, 3))
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + PIECE_TOKENS, "right")))
            rows = batch.slice(start, stop - start)
            a, b = (rows.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            ends_a, ends_b = np.cumsum(pair.first.sizes[a]), np.cumsum(pair.second.sizes[b])
            # Between two neighbouring ends, of whichever side, lies what one token of each side shares.
            shared = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
            shared = shared[np.diff(shared, prepend=0) > 0]
            links = (a[np.searchsorted(ends_a, shared)] << 32) | b[np.searchsorted(ends_b, shared)]
            until = np.concatenate(([0], ends_a))[rows.column(2).offsets.to_numpy()[1:] - rows.column(2).offsets.to_numpy()[0]]
            yield rows, links, np.searchsorted(until, shared)
            start = stop


def pair_counts(aligned: DataFrame, pair: Pair) -> DataFrame:
    """How often each pair of ids is linked in all documents: pair long, links long, best boolean.

    ``pair`` holds the first id in its upper half and the second in its lower.
    ``best`` marks the highest count among the pairs of a second id, ties included.
    """
    sent = aligned.sparkSession.sparkContext.broadcast(pair)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, links, row in _links(batches, sent.value):
            order = np.argsort(links, kind="stable")
            links, weights = links[order], rows.column(1).to_numpy()[row][order]
            first = np.flatnonzero(np.diff(links, prepend=-1))
            sums = np.add.reduceat(weights, first) if len(first) else weights
            yield pa.RecordBatch.from_arrays([pa.array(links[first]), pa.array(sums)], ["pair", "links"])

    pieces = aligned.select("text_id", "copies", "a_ids", "b_ids").mapInArrow(run, "pair long, links long")
    counts = saved(pieces.groupBy("pair").agg(F.sum("links").alias("links")))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    highest = counts.groupBy(second).agg(F.max("links").alias("most"))
    return counts.withColumn("second", second).join(highest, "second").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def link_measures(aligned: DataFrame, counts: DataFrame, pair: Pair, most: int = BROADCAST_PAIRS) -> DataFrame:
    """Per text: text_id, n_links, n_best (links whose pair is among the best), count_sum (of their pairs' counts).

    The counts go to all tasks in parts of at most about ``most`` pairs; each part adds its share to the sums.
    """
    context = aligned.sparkSession.sparkContext
    tokens = context.broadcast(pair)
    counts = saved(counts)
    parts = -(-counts.count() // most) or 1

    def measured(part: int) -> DataFrame:
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        arrays = context.broadcast([own.column(c).to_numpy() for c in ("pair", "links", "best")])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, numbers, best = arrays.value
            for rows, links, row in _links(batches, tokens.value):
                at = np.minimum(np.searchsorted(pairs, links), max(0, len(pairs) - 1))
                here = np.flatnonzero(pairs[at] == links) if len(pairs) else np.zeros(0, np.int64)
                at, row = at[here], row[here]
                sums = np.zeros((3, rows.num_rows), np.int64)
                for total, values in zip(sums, (np.ones(len(at), np.int64), best[at], numbers[at]), strict=True):
                    np.add.at(total, row, values)
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, sums)], ["text_id", "n_links", "n_best", "count_sum"])

        return aligned.select("text_id", "copies", "a_ids", "b_ids").mapInArrow(run, "text_id string, n_links long, n_best long, count_sum long")

    sums = [F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return reduce(DataFrame.union, map(measured, range(parts))).groupBy("text_id").agg(*sums)


def per_document(docs: DataFrame, texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of ``texts`` (with text_id and copies) for every document; those of frequent texts are broadcast."""
    own = docs.select(F.col(id_column).alias("doc_id"), F.sha2(F.coalesce(text_column, F.lit("")), 256).alias("text_id"))
    least = (texts.agg(F.sum("copies")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(texts.where(F.col("copies") > least))
    rest = own.join(hot.select("text_id"), "text_id", "left_anti").join(texts.where(F.col("copies") <= least), "text_id")
    return own.join(hot, "text_id").unionByName(rest)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links and their counts, and a digest of the groups' text."""
    docs = table(spark, folder, "documents")
    pair = read_pair(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), default_model())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = saved(align(distinct_texts(docs), pair).select("text_id", "copies", "a_ids", "b_ids", "n_groups", digest))
    measures = link_measures(aligned, pair_counts(aligned, pair), pair)
    sizes = (F.size("a_ids").cast("long").alias("n_a"), F.size("b_ids").cast("long").alias("n_b"))
    texts = saved(aligned.select("text_id", "copies", *sizes, "n_groups", "groups_sha256").join(measures, "text_id"))
    found = per_document(docs, texts)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
