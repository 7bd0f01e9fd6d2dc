"""Ranked lexical search: the documents that score highest for each query, by Block-Max MaxScore.

The index is a table cut into shards of documents.  A shard numbers its
documents by length and lists, for every term, the numbers of the documents
that hold it.  A list is cut into blocks, packed one by one, each with its first
document and its highest number of occurrences; as documents are numbered by
length, these two bound every score in the block.

A query is answered shard by shard.  Its terms' lists are ordered by the bound
of their whole list.  Lists are added up from the highest bound on until the
other lists together can't lift a document to the k-th score found: these first
lists are essential, and only documents in them are candidates.  On the other
lists, block bounds reject candidates before a block is unpacked.  Each shard
returns its k best, and the heaps of all shards are merged.

A document's score sums, over the query's terms with repeats,
``w * ((10^9 * tf) div (1000 * tf + 12 * m))`` with ``w = floor(1000 * ln((2N + 2) / (2 df + 1)))``
and ``m = 75 + (25 * n * N) div L``: N documents hold a term, L terms are in all
of them, n in this one; df documents hold the term, tf times this one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.llm.byte_bpe import gathered
from snapkeep.llm.texts import mixed, saved, table, text_pieces

BEST = 20
#: Documents of a block, and text bytes from which on a shard is complete.
BLOCK, SHARD_BYTES = 128, 16_000_000
#: Characters of queries that are answered together; more queries are answered in rounds.
ROUND_CHARACTERS = 4_000_000

# A term is a run of digits, letters and characters beyond ASCII; A-Z are lower-cased, other letters not.
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order; null has none."""
    return [term.translate(_ASCII_LOWER) for term in _TERM.findall(text or "")]


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each term in the lower-cased bytes of texts: where it starts, its size, its hash and its text's row."""
    inside = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    sizes = np.flatnonzero(ends) + 1 - starts
    if not len(starts):
        return starts, sizes, np.zeros(0, np.uint64), starts
    letters, _ = gathered(data, starts, sizes)
    before = np.cumsum(sizes) - sizes
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _STEP, np.uint64))
    sums = np.add.reduceat(_BYTE[letters] * powers[np.arange(len(letters)) - np.repeat(before, sizes)], before)
    return starts, sizes, mixed(sums), np.searchsorted(offsets, starts, "right") - 1


class _Shard:
    """Collects the terms of documents and packs their lists."""

    def __init__(self):
        self.ids, self.lengths, self.found, self.words, self.bytes = [], [], [], {}, 0

    def add(self, ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> None:
        data = _LOWER[data]
        starts, sizes, hashes, rows = _terms(data, offsets)
        lengths = np.bincount(rows, minlength=len(ids))
        first = sum(map(len, self.ids))
        # Occurrences of a term in a document become one number; the terms' letters are kept once.
        order = np.lexsort((rows, hashes))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        at = np.flatnonzero(new)
        self.found.append((hashes[at], rows[at] + first, np.diff(np.append(at, len(hashes)))))
        distinct = at[np.diff(hashes[at], prepend=~hashes[:1]) != 0]
        for key, place in zip(hashes[distinct].tolist(), order[distinct].tolist(), strict=True):
            if key not in self.words:
                self.words[key] = data[starts[place]:starts[place] + sizes[place]].tobytes()
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.bytes += int(offsets[-1])

    def rows(self, name: str) -> Iterator[pa.RecordBatch]:
        """A row with the documents' ids and lengths, by ascending length, and a row per term."""
        lengths = np.concatenate(self.lengths)
        by_length = np.argsort(lengths, kind="stable")
        number = np.empty_like(by_length)
        number[by_length] = np.arange(len(by_length))
        ids = pa.concat_arrays(self.ids).take(pa.array(by_length))
        one = pa.array([0, len(ids)], pa.int32())
        yield _index_rows(
            [name], [None], [int((lengths > 0).sum())], pa.ListArray.from_arrays(one, ids),
            pa.ListArray.from_arrays(one, pa.array(lengths[by_length])), *_NO_BLOCKS,
        )
        hashes, docs, times = (np.concatenate(x) for x in zip(*self.found, strict=True))
        docs = number[docs]
        order = np.lexsort((docs, hashes))
        hashes, docs, times = hashes[order], docs[order], times[order]
        if not len(hashes):
            return
        lists = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
        place = np.arange(len(docs)) - np.repeat(lists, np.diff(np.append(lists, len(docs))))
        blocks = np.flatnonzero(place % BLOCK == 0)
        held = np.diff(np.append(blocks, len(docs)))
        steps = np.diff(docs, prepend=0)
        steps[blocks] = 0  # a block's first document stands in its header
        most = np.maximum.reduceat(times, blocks)
        packed, ends = _packed(steps, times, held, np.maximum.reduceat(steps, blocks), most)
        blocks_until = np.searchsorted(blocks, np.append(lists, len(docs))).astype(np.int32)
        sizes = np.diff(np.append(lists, len(docs)))
        in_blocks = lambda values: pa.ListArray.from_arrays(pa.array(blocks_until), pa.array(values))
        yield _index_rows(
            [name] * len(lists), [self.words[h].decode() for h in hashes[lists].tolist()], sizes,
            *(pa.nulls(len(lists), pa.list_(kind)) for kind in (ids.type, pa.int64())),
            in_blocks(docs[blocks]), in_blocks(most), in_blocks(np.diff(ends, prepend=0)),
            pa.array([packed[a:b] for a, b in zip(*_spans(ends, blocks_until), strict=True)], pa.binary()),
        )


def _spans(ends: np.ndarray, until: np.ndarray) -> tuple[list[int], list[int]]:
    places = np.concatenate(([0], ends))[until].tolist()
    return places[:-1], places[1:]


_COLUMNS = ("shard", "term", "documents", "ids", "lengths", "first", "most", "bytes", "packed")
_NO_BLOCKS = (*(pa.nulls(1, pa.list_(pa.int64())) for _ in range(3)), pa.nulls(1, pa.binary()))


def _index_rows(name, term, documents, *columns) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64())
    plain = [pa.array(values, kind) for values, kind in zip((name, term, documents), kinds, strict=True)]
    return pa.RecordBatch.from_arrays([*plain, *columns], list(_COLUMNS))


def _width(most: np.ndarray) -> np.ndarray:
    """Bytes that hold each value: 1, 2, 4 or 8."""
    return 1 << np.searchsorted(np.array([1 << 8, 1 << 16, 1 << 32]), most, "right")


def _packed(steps, times, held, most_step, most_time) -> tuple[bytes, np.ndarray]:
    """All blocks, and where each ends: its steps, then its numbers of occurrences, each in as few bytes as its largest needs."""
    widths = np.stack((_width(most_step), _width(most_time)))
    ends = np.cumsum((widths * held).sum(0))
    starts = np.stack((ends - (widths * held).sum(0), ends - widths[1] * held))
    packed = np.zeros(int(ends[-1]), np.uint8)
    place = np.arange(len(steps)) - np.repeat(np.cumsum(held) - held, held)
    for values, width, start in zip((steps, times), widths, starts, strict=True):
        own = np.repeat(width, held)
        at = np.repeat(start, held) + own * place
        letters = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        for i in range(int(width.max())):
            some = own > i
            packed[at[some] + i] = letters[some, i]
    return packed.tobytes(), ends


class _List:
    """A term's documents in one shard, and what the term adds to their scores."""

    def __init__(self, documents: int, first, most, sizes, packed: bytes, norm: np.ndarray, weight: int):
        self.documents, self.first, self.most, self.packed, self.norm, self.weight = documents, first, most, packed, norm, weight
        self.ends = np.cumsum(sizes)
        self.bounds = weight * _impact(most, norm[first])  # no later document of a block is shorter than its first
        self.bound = int(self.bounds.max())
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def scores(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and their scores; it is unpacked when first asked for."""
        if block not in self.unpacked:
            held = min(BLOCK, self.documents - block * BLOCK)
            content = self.packed[self.ends[block - 1] if block else 0:self.ends[block]]
            width = int(_width(self.most[block:block + 1])[0])
            steps = np.frombuffer(content, f"<u{len(content) // held - width}", held)
            docs = self.first[block] + np.cumsum(steps, dtype=np.int64)
            times = np.frombuffer(content, f"<u{width}", held, len(content) - held * width).astype(np.int64)
            self.unpacked[block] = docs, self.weight * _impact(times, self.norm[docs])
        return self.unpacked[block]


def _impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def best_of_shard(lists: list[tuple[_List, int]], rank: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``best`` documents of a shard for a query.

    ``lists`` holds its terms' lists with the number of times that the query
    has the term, and ``rank`` the order of documents with equal scores.
    """
    lists = sorted(((x, n) for x, n in lists if x.bound > 0), key=lambda x: -x[0].bound * x[1])
    rest = sum(x.bound * n for x, n in lists)  # what the lists not yet added can add at most
    scores = np.zeros(len(rank), np.int64)
    least, tried = 1, 0
    while tried < len(lists) and rest >= least:  # essential lists
        one, n = lists[tried]
        for block in range(len(one.first)):
            docs, added = one.scores(block)
            scores[docs] += n * added
        rest -= n * one.bound
        tried += 1
        least = _kth(scores, best)
    candidates = np.flatnonzero((scores > 0) & (scores + rest >= least))
    for one, n in lists[tried:]:
        rest -= n * one.bound
        blocks = np.searchsorted(one.first, candidates, "right") - 1
        bounds = np.where(blocks >= 0, n * one.bounds[blocks], 0)
        keep = scores[candidates] + bounds + rest >= least
        candidates, blocks = candidates[keep], blocks[keep]
        wanted = np.zeros(len(rank), bool)
        wanted[candidates] = True
        for block in np.unique(blocks[blocks >= 0]).tolist():
            docs, added = one.scores(block)
            mine = wanted[docs]
            scores[docs[mine]] += n * added[mine]
        least = max(least, _kth(scores[candidates], best))
    first = np.lexsort((rank[candidates], -scores[candidates]))[:best]
    return candidates[first], scores[candidates[first]]


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, 1 if fewer documents have any."""
    return max(1, int(np.partition(scores, -k)[-k])) if len(scores) >= k else 1


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The index of all rows of ``docs``: rows with a term list its documents, one row a shard without a term names them all.

    A null text has no terms and is never found; an empty table has an empty index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, task, numbers = _Shard(), TaskContext.get().partitionId(), count()
        for part, data, offsets in text_pieces(batches, 1):
            shard.add(part.column(0), data, offsets)
            if shard.bytes >= shard_bytes:
                yield from shard.rows(f"{task}-{next(numbers)}")
                shard = _Shard()
        if shard.ids:
            yield from shard.rows(f"{task}-{next(numbers)}")

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"shard string, term string, documents long, ids array<{kind}>, lengths array<long>"
    return docs.select(id_column, text_column).mapInArrow(run, f"{schema}, first array<long>, most array<long>, bytes array<long>, packed binary")


def _rounds(queries: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[object, Counter]]]:
    """The queries with their terms, in rounds of bounded size."""
    found, size = [], 0
    for item, text in queries.select(id_column, text_column).toLocalIterator():
        found.append((item, Counter(terms_of(text))))
        size += len(text or "")
        if size >= ROUND_CHARACTERS:
            yield found
            found, size = [], 0
    if found:
        yield found


def search(index: DataFrame, queries: DataFrame, id_column: str = "item_id", text_column: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each row of ``queries``: item_id, rank from 1, doc_id, score.

    ``index`` is a saved result of ``build_index``.  Scores are above 0, so a
    query may have fewer documents, or none, as one without terms.  Equal scores
    are ranked by ascending doc_id, a null id first.  Rows that repeat a query id
    are queries of their own and repeat its ranks.
    """
    spark = index.sparkSession
    sizes = index.where("term is null").select(F.sum("documents"), F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")))
    all_documents, all_terms = (x or 0 for x in sizes.first())
    kind = index.schema["ids"].dataType.elementType.simpleString()
    names = T.StructType().add("query", "long").add("item_id", queries.schema[id_column].dataType)

    def answered(first: int, items: list[tuple[object, Counter]]) -> DataFrame:
        terms = sorted(set().union(*(terms for _, terms in items)))
        wanted = F.broadcast(spark.createDataFrame([(term,) for term in [*terms, None]], "wanted string"))
        lists = index.join(wanted, F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
        held = lists.where("term is not null").groupBy("term").agg(F.sum("documents")).collect()  # a row per term of this round
        weights = {term: math.floor(1000 * math.log((2 * all_documents + 2) / (2 * n + 1))) for term, n in held}
        sent = spark.sparkContext.broadcast(([terms for _, terms in items], weights))

        def run(shard: pa.Table) -> pa.Table:
            asked, weights = sent.value
            rows = {term: i for i, term in enumerate(shard.column("term").to_pylist())}
            ids, lengths = (shard.column(c)[rows[None]].values for c in ("ids", "lengths"))
            norm = 75 + 25 * lengths.to_numpy() * all_documents // max(1, all_terms)
            rank = np.empty(len(ids), np.int64)
            rank[pc.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            lists = {}
            for term, i in rows.items():
                if term is not None:
                    blocks = (shard.column(c)[i].values.to_numpy() for c in ("first", "most", "bytes"))
                    documents, packed = (shard.column(c)[i].as_py() for c in ("documents", "packed"))
                    lists[term] = _List(documents, *blocks, packed, norm, weights[term])
            found = [best_of_shard([(lists[t], n) for t, n in terms.items() if t in lists], rank, best) for terms in asked]
            query = np.repeat(np.arange(first, first + len(asked)), [len(docs) for docs, _ in found])
            docs, scores = (np.concatenate(x) for x in zip(*found, strict=True))
            return pa.table([pa.array(query), ids.take(pa.array(docs)), pa.array(scores)], names=["query", "doc_id", "score"])

        found = lists.groupBy("shard").applyInArrow(run, f"query long, doc_id {kind}, score long")
        numbered = spark.createDataFrame([(first + i, item) for i, (item, _) in enumerate(items)], names)
        return found.join(F.broadcast(numbered), "query").select("query", "item_id", "doc_id", "score")

    rounds, first = [], 0
    for items in _rounds(queries, id_column, text_column):
        rounds.append(answered(first, items))
        first += len(items)
    if not rounds:
        return spark.createDataFrame([], names).selectExpr("item_id", "0 rank", f"cast(null as {kind}) doc_id", "0L score")
    # Spark keeps only the best rows of each task before it merges them.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, rounds).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item the 20 documents most like it in words."""
    index = saved(build_index(table(spark, folder, "documents")))
    return search(index, table(spark, folder, "benchmark"))
