"""Byte-level BPE: texts to token ids and back, without a regular expression.

Encoding takes three steps per piece of a batch:

1. Every code point gets a class from an array (letter, number, white space,
   apostrophe, ...).
2. Each class stands for a transition function of a small automaton that knows
   where tokens begin.  Composing functions is associative, so the states at all
   positions come from one scan: blocks are scanned side by side, the blocks'
   totals are scanned in turn, and every block then starts from its true state.
   The automaton cuts texts as this split pattern does:
   ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
3. Each slice is merged pair by pair, lowest rank first, and remembered.

Token ids come with the byte offset at which each token begins; decoding writes
the tokens' bytes to those offsets.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.texts import table, text_pieces

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Slices remembered per Python worker; beyond them the memory is emptied and filled anew.
REMEMBERED = 300_000
MERGED_TOGETHER = 20_000
#: Text bytes worked on at once; the arrays for them take many times as much.
PIECE_BYTES = 500_000
NEVER = 1 << 40

# Classes of code points. Letters that may follow an apostrophe in a contraction have their own.
LETTER, NUMBER, OTHER, BLANK, WHITE, QUOTE, SINGLE, R_OR_V, E, L = range(10)
# States: what the code point just read is part of.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_WHITE, AFTER_BLANK, AT_QUOTE, QUOTE_RV, QUOTE_L, SHORT, LONG = range(11)
# SHORT ends a contraction of one letter, LONG one of two.


def _next_state(state: int, kind: int) -> int:
    if kind == NUMBER:
        return IN_NUMBERS
    if kind == OTHER:
        return IN_OTHERS
    if kind in (BLANK, WHITE):
        return AFTER_BLANK if kind == BLANK else AFTER_WHITE
    if kind == QUOTE:
        return IN_OTHERS if state in (IN_OTHERS, AFTER_BLANK, AT_QUOTE) else AT_QUOTE
    if state == AT_QUOTE:
        return {SINGLE: SHORT, R_OR_V: QUOTE_RV, L: QUOTE_L}.get(kind, IN_LETTERS)
    return LONG if (state, kind) in ((QUOTE_RV, E), (QUOTE_L, L)) else IN_LETTERS


def _begins(before: int, state: int) -> bool:
    """Whether a token begins at a code point that isn't white space, given the states before and at it."""
    if before == AFTER_BLANK:
        return False
    if state in (IN_NUMBERS,):
        return before != IN_NUMBERS
    if state in (IN_OTHERS, AT_QUOTE):
        return before not in (IN_OTHERS, AT_QUOTE)
    if state in (SHORT, LONG):
        return False
    return before not in (IN_LETTERS, QUOTE_RV, QUOTE_L)


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number per class, and per class at a text's start; composition table; value of each function at START."""
    plain = [tuple(_next_state(s, k) for s in range(11)) for k in range(10)]
    first = [(f[START],) * 11 for f in plain]
    functions = list(dict.fromkeys([tuple(range(11)), *plain, *first]))
    number = {f: i for i, f in enumerate(functions)}
    products: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):  # close the set under composition
        for i in range(len(functions)):
            for a, b in ((i, done), (done, i)):
                f = tuple(functions[b][s] for s in functions[a])
                if f not in number:
                    number[f] = len(functions)
                    functions.append(f)
                products[a, b] = number[f]
        done += 1
    then = np.zeros((len(functions), len(functions)), np.uint8 if len(functions) < 256 else np.uint16)
    for (a, b), f in products.items():
        then[a, b] = f
    as_type = lambda fs: np.array([number[f] for f in fs], then.dtype)
    return as_type(plain), as_type(first), then, np.array([f[START] for f in functions], np.uint8)


_BEGINS = np.array([[_begins(a, b) for b in range(11)] for a in range(11)])


def _scan(functions: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The composition of each prefix of ``functions``."""
    if len(functions) <= 64:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = then[out[i - 1], out[i]]
        return out
    width = int(len(functions) ** 0.5) // 2 + 1
    blocks = np.zeros((-(-len(functions) // width), width), functions.dtype)  # 0 is the identity
    blocks.reshape(-1)[: len(functions)] = functions
    steps = np.ascontiguousarray(blocks.T)
    flat, size = then.reshape(-1), np.intp(len(then))
    for i in range(1, width):
        steps[i] = flat[steps[i - 1] * size + steps[i]]
    before = np.concatenate(([0], _scan(steps[-1], then)[:-1])).astype(np.intp)
    return flat[before * size + steps].T.reshape(-1)[: len(functions)]


def code_point_classes() -> np.ndarray:
    """The class of every code point, with letters, numbers and white space as the tokenizer library tells them apart."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        finder = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(finder.encode_ordinary(points)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    for letters, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", SINGLE), ("rv", R_OR_V), ("e", E), ("l", L)):
        classes[[ord(x) for x in letters]] = kind
    return classes


def token_slices(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The byte positions at which slices begin in the UTF-8 bytes of texts, of which each begins at one of ``offsets``."""
    head = (data & 0xC0) != 0x80
    at = np.flatnonzero(head)
    kinds = classes[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    plain, first, then, value = _automaton()
    functions = plain[kinds]
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    starts = starts[:-1][at]
    functions[starts] = first[kinds[starts]]
    states = value[_scan(functions, then)]
    white = (states == AFTER_BLANK) | (states == AFTER_WHITE)
    before = np.concatenate(([START], states[:-1])).astype(np.uint8)
    begins = _BEGINS[before, states]
    # "'re" and the like are known one code point later: the letter after the quote then begins nothing.
    begins[:-1] &= states[1:] != LONG
    follows = np.concatenate((~white[1:] & ~starts[1:], [False]))  # more text of the same row, not white
    run = np.concatenate(([True], ~white[:-1]))
    begins = np.where(white, run | follows, begins) | starts
    return at[begins]


class Vocabulary:
    """Token bytes by rank, read from a rank file (one base64 token and its rank per line), and the slices merged so far."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        # Every way to make a token of two others, as one number per pair, in order.
        made = {
            (self.ranks[t[:i]] << 32) + self.ranks[t[i:]]: rank
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.pairs = np.array(sorted(made), np.int64)
        self.pair_ranks = np.array([made[p] for p in self.pairs.tolist()], np.int64)
        del made
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}  # slice to its place in the lists below
        self.known_ids, self.known_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two neighbours make; NEVER if none. A negative id stands for no neighbour."""
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of slices of similar length, side by side: their flat list and the count per slice.

        In each turn every slice joins one pair, that of the lowest rank and
        leftmost of equals, until no slice has a pair left to join.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(sizes.max()) + 1
        place = np.arange(width)
        filled = place < sizes[:, None]
        ids = np.full((len(pieces), width), -1, np.int64)
        ids[filled] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full_like(ids, NEVER)
        ranks[:, :-1] = self.joined(ids[:, :-1], ids[:, 1:])
        done, rows = np.full_like(ids, -1), np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(1)
            low = ranks[np.arange(len(rows)), at]
            over = low == NEVER
            if over.any():
                done[rows[over], : ids.shape[1]] = ids[over]
                rows, ids, ranks, at, low = (x[~over] for x in (rows, ids, ranks, at, low))
            n = np.arange(len(rows))
            ids[n, at] = low
            # What stands right of the joined pair moves up by one.
            shifted = place[: ids.shape[1] - 1] + (place[: ids.shape[1] - 1] > at[:, None])
            ids, ranks = np.take_along_axis(ids, shifted, 1), np.take_along_axis(ranks, shifted, 1)
            right = np.where(at + 1 < ids.shape[1], ids[n, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            ranks[n, at] = self.joined(low, right)
            has_left = n[at > 0]
            ranks[has_left, at[has_left] - 1] = self.joined(ids[has_left, at[has_left] - 1], low[has_left])
        return done[done >= 0], (done >= 0).sum(1)

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one slice of any length, with a heap of its pairs."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))  # end of the token that begins here; 0 once it was joined to the one before
        left = list(range(-1, size - 1))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= size or end[middle] != stop:
                continue  # one of the two has changed since
            end[i], end[middle] = stop, 0
            if stop < size:
                left[stop] = i
            for a in (left[i], i):
                if a >= 0 and end[a] < size and (r := ranks.get(piece[a:end[end[a]]])) is not None:
                    heappush(heap, (r, a, end[end[a]]))
        return [ranks[piece[i:end[i]]] for i in range(size) if end[i]]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all slices, and the count of ids per slice."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = sorted(set(pieces).difference(self.known), key=len)
        found, counts = [self.known_ids], [np.zeros(0, np.int64)]
        for most in (6, 10, 16, 32, 64):
            cut = bisect_right(new, most, key=len)
            for i in range(0, cut, MERGED_TOGETHER):
                ids, sizes = self.merge(new[i:min(cut, i + MERGED_TOGETHER)])
                found.append(ids.astype(np.int32))
                counts.append(sizes)
            self.known.update(zip(new[:cut], range(len(self.known), len(self.known) + cut), strict=True))
            new = new[cut:]
        for piece in new:
            ids = self.merge_long(piece)
            found.append(np.array(ids, np.int32))
            counts.append(np.array([len(ids)]))
            self.known[piece] = len(self.known)
        self.known_ids = np.concatenate(found)
        self.known_ends = np.concatenate((self.known_ends, self.known_ends[-1] + np.cumsum(np.concatenate(counts))))
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        return gathered(self.known_ids, self.known_ends[at], self.known_ends[at + 1] - self.known_ends[at])


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that begin at ``starts``, one after another, and their sizes."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)], sizes


@lru_cache(1)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def read_vocabulary(path: str) -> bytes:
    """The rank file's content; it is a small file next to the job, sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id, token_ids and token_starts for batches of an id and a text."""
    for part, data, offsets in text_pieces(batches, 1, PIECE_BYTES):
        raw = data.tobytes()
        cuts = token_slices(data, offsets, classes).tolist() if raw else []
        ids, _ = vocabulary.encode([raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)], strict=False)])
        begins = np.cumsum(vocabulary.sizes[ids]) - vocabulary.sizes[ids]
        rows = np.searchsorted(begins, offsets).astype(np.int32)
        begins -= np.repeat(offsets[:-1], np.diff(rows))
        lists = [pa.ListArray.from_arrays(rows, pa.array(x.astype(np.int32))) for x in (ids, begins)]
        yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["doc_id", "token_ids", "token_starts"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """The same batches with the column decoded: each token's bytes written at the offset it came from."""
    for batch in batches:
        texts = []
        for ids, starts in zip(batch.column("token_ids"), batch.column("token_starts"), strict=True):
            if not ids.is_valid:
                texts.append(None)
                continue
            tokens, begins = ids.values.to_numpy(), starts.values.to_numpy()
            content, sizes = gathered(vocabulary.bytes, vocabulary.starts[tokens], vocabulary.sizes[tokens])
            text = np.zeros(int(begins[-1] + sizes[-1]) if len(tokens) else 0, np.uint8)
            text[np.arange(len(content)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)] = content
            texts.append(text.tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def _schema(docs: DataFrame, id_column: str) -> str:
    return f"doc_id {docs.schema[id_column].dataType.simpleString()}, token_ids array<int>, token_starts array<int>"


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of whole texts: doc_id, token_ids array<int>, token_starts array<int> (byte offsets).

    ``vocabulary`` is the path of a rank file.  A null or empty text has no
    tokens; texts that look like special tokens are ordinary text.  Repeated
    rows are encoded each, and an empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    lines, classes = context.broadcast(read_vocabulary(vocabulary)), context.broadcast(code_point_classes())
    run = lambda batches: _encoded(batches, _vocabulary(lines.value), classes.value)
    return docs.select(id_column, text_column).mapInArrow(run, _schema(docs, id_column))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The columns of ``encode`` and ``decoded`` binary, the UTF-8 bytes that the tokens stand for."""
    lines = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    run = lambda batches: _decoded(batches, _vocabulary(lines.value))
    return encoded.select("doc_id", "token_ids", "token_starts").mapInArrow(run, _schema(encoded, "doc_id") + ", decoded binary")


def encode_and_decode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``decode(encode(docs))`` in one pass, for checking that texts survive: tokens don't leave the Python worker in between."""
    context = docs.sparkSession.sparkContext
    lines, classes = context.broadcast(read_vocabulary(vocabulary)), context.broadcast(code_point_classes())
    run = lambda batches: _decoded(_encoded(batches, own := _vocabulary(lines.value), classes.value), own)
    return docs.select(id_column, text_column).mapInArrow(run, _schema(docs, id_column) + ", decoded binary")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its token count and the digests of its ids and of the text they decode to."""
    tokens = encode_and_decode(table(spark, folder, "documents"), default_vocabulary())
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
