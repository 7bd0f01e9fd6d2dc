"""Groups near-duplicate texts: an exact Jaccard join on five-word shingles, in which each link counts.

Two texts are linked when 100 * |A and B| >= 75 * |A or B| for their shingle
sets A and B.  Shingles are ordered from rare to frequent, by counts over all
documents; two linked sets then share a shingle among the first quarter of each
(prefix filter), so only those are joined.  Candidates also pass

* the length filter: the smaller set has at least 75 % of the larger one's size;
* the positional filter: enough shingles follow the shared one in both sets;
* the suffix filter: sets are split by hash into partitions, and where the two
  sets' counts in a partition differ in parity, at least one shingle is in one
  set only. The number of such partitions bounds the overlap.

What remains is verified against the texts, once per pair.

Groups of thousands of near copies would make millions of pairs, of which the
components need few.  So equal sets are merged first.  Then each set is compared
with one of a few chosen members per shared shingle, the most alike by the
partitions, and linked sets are merged; while many pairs remain between groups,
this is repeated with other members.  Last, all candidate pairs *between*
different groups are checked, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.llm.components import components
from snapkeep.llm.texts import in_small_batches, saved, shingle_sets, small_or_shuffled, table, text_pieces

#: Bytes of text whose shingles are computed at once.
PIECE_BYTES = 500_000
#: Counters for shingle frequencies; a shingle's count is that of its counter, which orders rare before frequent.
COUNTERS = 1 << 18
#: A shingle whose counter is this many times the mean is taken for shared without counting its documents, which may be many.
OFTEN = 16
#: Choices of the members that others are compared with first.
CHOICES = 4
#: Words of 64 partitions whose parities are compared while pairs are formed; larger sets need the finer ones after that.
COARSE = 16
#: How often sets outside a shingle's largest group may meet one of its members, while all pairs between groups
#: outnumber the prefixes. Only then are all of those pairs checked, so this affects the work, not the result.
TURNS = 1
#: Up to this many document ids are sent to all tasks to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: number of shingles, a 128-bit digest of the set, and the parities of its hash partitions, fine and coarse."""
    for part, data, offsets in text_pieces(batches, 1, PIECE_BYTES):
        sizes, digests, parities, coarse = [], [], [], []
        for shingles in shingle_sets(data, offsets):
            sizes.append(len(shingles))
            digests.append(np.array([shingles.sum(), (shingles * (shingles | np.uint64(1))).sum()], np.uint64).tobytes())
            parities.append(_parities(shingles, max(64, 1 << (2 * len(shingles)).bit_length())).tobytes())
            coarse.append(_parities(shingles, 64 * COARSE).view(np.int64))
        columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(parities, pa.binary())]
        columns.append(pa.array(coarse, pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "parities", "coarse"])


def _parities(shingles: np.ndarray, partitions: int) -> np.ndarray:
    """One bit per hash partition: whether it holds an odd number of shingles."""
    counts = np.bincount((shingles & np.uint64(partitions - 1)).astype(np.int64), minlength=partitions)
    return np.packbits((counts & 1).astype(np.uint8))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for _, data, offsets in text_pieces(batches, 1, PIECE_BYTES):
        for shingles in shingle_sets(data, offsets):
            # Shingles of one set may share a counter, which then counts each.
            np.add.at(counts, (shingles >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["counter", "n"])


def _prefixes(counts):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        often = OFTEN * frequency.mean()
        for part, data, offsets in text_pieces(batches, 1, PIECE_BYTES):
            rows, tokens, spots = [], [], []
            for row, shingles in enumerate(shingle_sets(data, offsets)):
                size = len(shingles)
                if size:
                    # Of equal frequency, the smaller hash comes first: all sets need the same order.
                    found = frequency[(shingles >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1)]
                    order = np.argsort(found, kind="stable")[: size - (3 * size + 3) // 4 + 1]
                    first = shingles[order]
                    rows.append(np.full(len(first), row))
                    tokens.append(first.view(np.int64))
                    # Size of the set, place in it and whether the shingle is frequent, in one number to keep the shuffle small.
                    spots.append((size << 32) + 2 * np.arange(len(first)) + (found[order] > often))
            if rows:
                columns = [part.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(x)) for x in (tokens, spots))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token", "spot"])

    return emit


def _suffix_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs that may be linked, with ``apart``: the share of partitions in which they differ."""
    for batch in batches:
        kept, apart = [], []
        sizes = [(batch.column(i).to_numpy()) for i in (2, 3)]
        for row, (x, y, total) in enumerate(zip(batch.column(4), batch.column(5), (sizes[0] + sizes[1]).tolist(), strict=True)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y))
            while len(x) != len(y):
                # Partitions are the low bits of the hash, so the finer split folds onto the coarser one.
                if len(x) > len(y):
                    x = x[: len(x) // 2] ^ x[len(x) // 2:]
                else:
                    y = y[: len(y) // 2] ^ y[len(y) // 2:]
            differ = int(np.bitwise_count(x ^ y).sum())
            if total >= 7 * differ:  # |A or B| - |A and B| is at most a seventh of |A| + |B| for linked sets
                kept.append(row)
                apart.append(differ / total)
        rows = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(apart, pa.float64())], ["a", "b", "apart"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_pieces([batch], 2, PIECE_BYTES):
            (_, other, bounds), = text_pieces([part], 3, most=1 << 62)
            both = zip(shingle_sets(data, offsets), shingle_sets(other, bounds), strict=True)
            keep = []
            for x, y in both:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= 75 * (len(x) + len(y) - shared))
            rows = part.filter(pa.array(keep, pa.bool_()))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], ["a", "b"])


class _Join:
    def __init__(self, docs: DataFrame):
        self.docs = in_small_batches(docs)
        kind = docs.schema["doc_id"].dataType.simpleString()
        self.pair = f"a {kind}, b {kind}"
        sets = docs.mapInArrow(_sets, f"doc_id {kind}, n_shingles long, digest binary, parities binary, coarse array<long>")
        self.sets = saved(sets)
        same = self.sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
        #: Every document with the first one that has the same set; null for an empty set.
        self.members = saved(
            self.sets.select("doc_id", "n_shingles", "digest").join(same, "digest", "left").select("doc_id", "n_shingles", "first")
        )
        self.prefixes = self._shared_prefixes(kind)

    def _shared_prefixes(self, kind: str) -> DataFrame:
        """The prefix shingles of distinct sets that several documents have."""
        counted = self.docs.mapInArrow(_frequencies, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
        counts = np.zeros(COUNTERS, np.int64)
        for counter, n in counted.toPandas().itertuples(index=False):  # a fixed number of counters
            counts[counter] = n
        counts = self.docs.sparkSession.sparkContext.broadcast(counts)
        prefixes = self.docs.mapInArrow(_prefixes(counts), f"doc_id {kind}, token long, spot long")
        # One shuffle both counts and keeps the rows. A frequent shingle has a group per document, so no group is large.
        group = Window.partitionBy("token", F.when(F.expr("spot % 2 = 1"), F.col("doc_id")))
        shared = prefixes.withColumn("n", F.count("*").over(group)).where("spot % 2 = 1 or n > 1").selectExpr(
            "doc_id", "token", "cast(shiftright(spot, 32) as int) as size", "cast(shiftright(spot & 4294967295L, 1) as int) as place"
        )
        firsts = self.members.where("doc_id = first").select("doc_id")
        return saved(shared.join(firsts, "doc_id", "left_semi"))

    def possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that the suffix filter leaves."""
        sets = self.sets.select("doc_id", "n_shingles", "parities")
        for side in ("a", "b"):
            own = sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parities").alias(f"p_{side}"))
            pairs = pairs.join(own, side)
        return pairs.select("a", "b", "n_a", "n_b", "p_a", "p_b").mapInArrow(_suffix_filter, f"{self.pair}, apart double")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts are linked."""
        pairs = saved(pairs.select("a", "b"))
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        if pairs.count() * 2 <= BROADCAST_IDS:
            wanted = F.broadcast(wanted)
        texts = self.docs.join(wanted, "doc_id", "left_semi")
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_linked, self.pair)

    def chosen_pairs(self) -> DataFrame:
        """Each set with the member most like it, of those chosen for its shingles."""
        choice = F.xxhash64("doc_id", F.pmod("token", F.lit(CHOICES)))
        chosen = self.prefixes.groupBy("token").agg(F.min(F.struct(choice.alias("c"), "doc_id", "size", "place")).alias("one"))
        chosen = chosen.select("token", *(F.col(f"one.{x}").alias(f"{x}_b") for x in ("doc_id", "size", "place")))
        pairs = self.prefixes.join(chosen, "token").where(_may_link).select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"))
        return self.nearest(pairs.distinct())

    def nearest(self, pairs: DataFrame) -> DataFrame:
        """For each set ``a`` the ``b`` most like it, of the pairs that may be linked."""
        return self.possible(pairs).groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))

    def divided(self, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The prefixes with their sets' groups, and the shingles that several groups have, each with its largest group."""
        own = self.prefixes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        own = saved(own.withColumn("component", F.coalesce("component", "doc_id")))
        sizes = own.groupBy("token", "component").count()
        largest = F.max_by("component", F.struct("count", "component")).alias("largest")
        shared = sizes.groupBy("token").agg(largest, F.sum("count").alias("rows"), F.max("count").alias("most"))
        return own, saved(shared.where("rows > most"))

    def pairs_between(self, own: DataFrame, shared: DataFrame, every: bool) -> DataFrame:
        """Candidate pairs of sets in different groups: all of them, or per shingle only those with one set of its largest group.

        Pairs inside a shingle's largest group are never formed: one side is always from the others.
        """
        marked = own.join(shared, "token").join(self.sets.select("doc_id", "coarse"), "doc_id")
        others = marked.where("component <> largest").select("token", *(F.col(x).alias(f"{x}_b") for x in _SET))
        partners = marked
        if not every:
            one = F.min(F.struct(F.xxhash64("doc_id", "token").alias("c"), *_SET)).alias("one")
            partners = marked.where("component = largest").groupBy("token").agg(one).select("token", "one.*")
        pairs = partners.join(others, "token").where(_may_link).where("component <> component_b").where(_coarse_filter)
        if not every:
            return pairs.select(F.col("doc_id_b").alias("a"), F.col("doc_id").alias("b")).distinct()
        return pairs.select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct()


_SET = ("doc_id", "size", "place", "component", "coarse")

#: The length and positional filters. A linked pair passes at the first shingle that the two share.
_may_link = """
    doc_id <> doc_id_b and 4 * least(size, size_b) >= 3 * greatest(size, size_b)
    and 7 * least(size - place, size_b - place_b) >= 3 * (size + size_b)
"""

#: The suffix filter on the coarse partitions.
_coarse_filter = f"7 * ({' + '.join(f'bit_count(coarse[{i}] ^ coarse_b[{i}])' for i in range(COARSE))}) <= size + size_b"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest id reachable by links, itself included).

    Words are runs of characters other than space and tab to carriage return,
    with A-Z lower-cased.  A text of fewer than five words is one shingle, its
    whole sequence; null, empty and white-space texts have none and are linked
    with nothing.  Ids must be distinct; an empty table gives no rows.
    """
    join = _Join(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")))
    links = saved(join.verified(join.chosen_pairs()))
    groups = components(links)
    for turn in range(TURNS, -1, -1):
        own, shared = join.divided(groups)
        ahead = shared.agg(F.sum(F.expr("rows * (rows - most)"))).first()[0] or 0
        every = not turn or ahead <= own.count()
        pairs = join.pairs_between(own, shared, every)
        links = saved(join.verified(join.possible(pairs) if every else join.nearest(pairs)))
        if not links.isEmpty():
            groups = components(links.union(groups.select("node", "component")))
        if every:
            break
    members = join.members.join(groups.withColumnRenamed("node", "first"), "first", "left")
    return members.select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group, all columns kept."""
    dropped = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(small_or_shuffled(dropped), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))
