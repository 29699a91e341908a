"""Documents whose word shingles are nearly the same sets, found by counting shared shingles.

Two documents link if the Jaccard similarity of their sets of shingles reaches a
threshold. Such pairs are found by T-occurrence search: an inverted index lists
the documents of every shingle, and a document looks for others that occur on at
least T of its own lists. Following DivideSkip, the short lists are merged with a
heap, and only documents found often enough there are looked up in the long lists
by binary search.

One index over all documents would not fit a task, so documents are first dealt
to clusters. Shingles are hashed to so many parts that two linked documents can
not differ in all of them; both then have the same shingles in some part.
Documents that share a part, directly or through others, form a cluster, which has
an index of its own. A cluster beyond ``INDEX_SHINGLES`` is searched piece by
piece: what is linked counts as one from then on, and only documents that may still
link different components are compared across pieces.

Equal sets are one node from the start. A null or blank text has no shingles and is
linked with nothing; with fewer words than a shingle has, the whole sequence is one.
A repeated key counts as one more document; rows without a key take no part. Shingles
and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.columns import utf8_texts
from staffwise.operators.components import smallest_reachable
from staffwise.llm.words import UNBROKEN, grouped, mixed, read_words, run_hashes
from staffwise.session import materialize

# An index holds about so many shingles.
INDEX_SHINGLES = 1 << 20
# What a binary search costs against a merging step, as DivideSkip weighs them.
PROBE_WEIGHT = 0.0005
# So many long lists are looked up before the next sets are given up.
PROBED_LISTS = 16
# So many times may the largest set of a size class be as large as one linked with the smallest.
CLASS_STEPS = 4
_HALF = np.uint64(32)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text. White space and capitals are those of ASCII."""
    read = read_words(texts, UNBROKEN)
    counts = np.diff(read.first)
    runs = run_hashes(read.hashes, words)
    found = []
    for first, count in zip(read.first.tolist(), counts.tolist()):
        if count >= words:
            shingles = np.sort(runs[first:first + count - words + 1])
            found.append(shingles[np.diff(shingles, prepend=~shingles[:1]) != 0])
        else:
            found.append(run_hashes(read.hashes[first:first + count], count)[:1] if count else np.zeros(0, np.uint64))
    return found


def set_number(shingles: np.ndarray) -> int:
    """What a set is known by: a hash as a signed 64-bit number."""
    return xxhash.xxh64_intdigest(shingles.tobytes(), 1) - (1 << 63)


@lru_cache
def size_classes(percent: int) -> list[int]:
    """First sizes of classes such that linked sets lie in the same class or in neighbouring ones."""
    firsts = [1]
    while firsts[-1] < 1 << 40:
        following = firsts[-1]
        for _ in range(CLASS_STEPS):
            following = following * 100 // percent + 1
        firsts.append(following)
    return firsts


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key for the shingles in each part of a sorted set. Two different linked sets have a key in common.

    Parts are ranges of hashes. A set is dealt as its own size class is and, if it may be linked
    with sets of the next one, as that is too, so that any two linked ones have a way of dealing
    in common. A set differs from linked ones in at most ``most`` shingles, hence in so many parts.
    Should it fill no more parts than that, it is dealt once more with other hashes.
    """
    size = len(shingles)
    firsts = size_classes(percent)
    own = bisect_right(firsts, size)
    partner = size * 100 // percent
    found = []
    for top in (own, own + 1) if partner >= firsts[own] else (own,):
        most = (size + min(partner, firsts[top] - 1)) * (100 - percent) // (100 + percent)
        widest = 2 * (firsts[top] - 1) * (100 - percent) // (100 + percent)
        if not most:
            continue
        parts = np.uint64(widest + widest // 256 + 2)
        seed, filled, hashes = 0, 0, shingles
        while filled <= most:
            part = (hashes >> _HALF) * parts >> _HALF
            begins = np.flatnonzero(np.diff(part, prepend=~part[:1]))
            found.append(mixed(np.add.reduceat(hashes, begins) ^ mixed(part[begins] << np.uint64(20) ^ np.uint64(top << 8 | seed))))
            filled, seed = len(begins), seed + 1
            if filled <= most:
                hashes = np.sort(mixed(shingles + np.uint64(seed)))
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


class Index:
    """Inverted lists of the shingles of some sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.count = len(sets)
        _, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.first = np.cumsum([0, *self.sizes])
        owner = np.repeat(np.arange(self.count), self.sizes)
        order = np.argsort(self.tokens, kind="stable")
        self.owners = owner[order]
        # A list's entries in rising order, all lists in one array, for binary search.
        self.entries = self.tokens[order] * self.count + self.owners
        self.begins = np.cumsum([0, *np.bincount(self.tokens)])

    def linked(self, which: int, among: np.ndarray) -> np.ndarray:
        """The sets marked in ``among`` that are linked to set number ``which``."""
        size, percent = int(self.sizes[which]), self.percent
        tokens = self.tokens[self.first[which]:self.first[which + 1]]
        lengths = self.begins[tokens + 1] - self.begins[tokens]
        tokens = tokens[np.argsort(lengths, kind="stable")]
        # The fewest shingles in common with any linked set: all of a set of nine tenths, say, or more with larger ones.
        smallest = max(int(self.sizes[among].min()), -(-percent * size // 100))
        least = -(-percent * (size + smallest) // (100 + percent))
        if least > size:
            return np.zeros(0, np.int64)
        long = min(least - 1, int(least / (PROBE_WEIGHT * log2(lengths.max() + 1) + 1)))
        short = len(tokens) - long
        lists = (self.owners[a:b] for a, b in zip(self.begins[tokens[:short]].tolist(), self.begins[tokens[:short] + 1].tolist()))
        seen = Counter(merge(*(owners[among[owners]].tolist() for owners in lists)))
        if not seen:
            return np.zeros(0, np.int64)
        found, shared = np.array(list(seen.items())).T
        # So many shingles a linked set of that size has in common; sets that cannot get there are given up early.
        needed = -(-percent * (size + self.sizes[found]) // (100 + percent))
        for at in range(short, len(tokens) + PROBED_LISTS, PROBED_LISTS):
            likely = shared + max(0, len(tokens) - at) >= needed
            found, shared, needed = found[likely], shared[likely], needed[likely]
            if not len(found):
                break
            wanted = tokens[at:at + PROBED_LISTS, None] * self.count + found
            places = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            shared += (self.entries[places] == wanted).sum(axis=0)
        return found


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which are linked directly or through others.

    Sets with rare shingles come first: their short lists rule out most others at once. A set
    looks only for later ones that it is not yet connected with.
    """
    index = Index(sets, percent)
    lengths = np.diff(index.begins)[index.tokens]
    order = np.argsort(np.add.reduceat(lengths, index.first[:-1]) / index.sizes, kind="stable")
    part = np.arange(len(sets))
    later = np.ones(len(sets), bool)
    for which in order.tolist():
        later[which] = False
        among = later & (part != part[which])
        if not among.any():
            continue
        for other in index.linked(which, among).tolist():
            if part[other] != part[which]:
                part[part == part[other]] = part[which]
                yield which, other


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows that agree in their first two columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        a, b = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(batch)]
        if held and (held[-1].column(0)[-1], held[-1].column(1)[-1]) != (batch.column(0)[0], batch.column(1)[0]):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _search(tiles: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` within each tile; ``tiles`` has ``cluster``, ``tile``, ``number`` and ``shingles``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if len(group) < 2:
                continue
            numbers = group.column("number").to_numpy()
            column = group.column("shingles").combine_chunks()
            values, cuts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            links = np.array(list(spanning_links([values[s:e] for s, e in zip(cuts, cuts[1:])], percent)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[links[:, 0]]), pa.array(numbers[links[:, 1]])], names=["a", "b"])

    tiles = tiles.select("cluster", "tile", "number", "shingles")
    return tiles.repartition("cluster", "tile").sortWithinPartitions("cluster", "tile").mapInArrow(run, "a bigint, b bigint")


def _with_pieces(sets: DataFrame, index_shingles: int) -> DataFrame:
    """``sets`` with the number of ``pieces`` of their cluster and the ``piece`` they are in."""
    pieces = sets.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / index_shingles).cast("bigint").alias("pieces"))
    return sets.join(pieces, "cluster").withColumn("piece", F.pmod(F.xxhash64("number"), "pieces"))


def _links(sets: DataFrame, rows: DataFrame, percent: int, index_shingles: int) -> DataFrame:
    """Links that connect all linked sets. ``rows`` tells which sets share a part (``shared``, ``number``)."""
    pieces = materialize(_with_pieces(sets, index_shingles))
    links = materialize(_search(pieces.withColumn("tile", F.col("piece")), percent))
    large = pieces.where("pieces > 1").drop("pieces", "piece")
    if large.isEmpty():
        return links
    # Pieces of a large cluster are joined through one set of each component, as long as that helps.
    before = None
    while True:
        parts = materialize(smallest_reachable(links).withColumnsRenamed({"node": "number", "component": "part"}))
        known = large.join(parts, "number", "left").withColumn("part", F.coalesce("part", "number"))
        heads = materialize(_with_pieces(known.where(F.col("part") == F.col("number")).drop("part"), index_shingles))
        count = heads.count()
        if before is not None and count > before * 0.9:
            break
        before = count
        links = materialize(links.unionByName(_search(heads.withColumn("tile", F.col("piece")), percent)))
    # Only sets that share a part with one of another component may still be linked to it.
    parted = rows.join(known.select("number", "part"), "number")
    apart = parted.groupBy("shared").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    open_sets = parted.join(apart, "shared").select("number").distinct()
    rest = _with_pieces(large.join(open_sets, "number", "left_semi"), index_shingles)
    # Tile (i, j) holds pieces i and j, so every two sets meet in one.
    tiles = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1),
                        lambda o: F.least("piece", o) * F.col("pieces") + F.greatest("piece", o))
    return links.unionByName(_search(rest.withColumn("tile", F.explode(tiles)), percent))


def _described(texts: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """``key``, ``size`` and ``number`` of the set of each row (``key``, ``text``), with its ``parts`` or, if ``whole``, its ``shingles``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, some in grouped(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                sets = shingle_sets(some, words)
                lists = [s.view(np.int64) if whole else part_keys(s, percent) for s in sets]
                ends = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_number(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *lists])))],
                    names=["key", "size", "number", "list"])

    return texts.mapInArrow(run, "key bigint, size bigint, number bigint, list array<bigint>").withColumnRenamed("list", "shingles" if whole else "parts")


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, percent: int = 90,
                       index_shingles: int = INDEX_SHINGLES) -> DataFrame:
    """Per document the number of its distinct shingles and the smallest key it is linked to, directly or through others.

    ``percent`` is the least similarity, from 80 to 99. Returns the key, ``n_shingles`` and ``component_id``.
    """
    if not 80 <= percent < 100:
        raise ValueError("percent must be from 80 to 99")
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    described = materialize(_described(texts, words, percent, whole=False))
    rows = described.select(F.explode("parts").alias("shared"), "number")
    shared = rows.groupBy("shared").agg(F.min("number").alias("low"), F.max("number").alias("high")).where("low != high")
    rows = materialize(rows.join(shared, "shared").select("shared", "number", "low").distinct())
    clusters = smallest_reachable(rows.select(F.col("number").alias("a"), F.col("low").alias("b")))
    clusters = materialize(clusters.withColumnsRenamed({"node": "number", "component": "cluster"}))

    # The shingles of one document of every clustered set; another document may have the same key.
    some = described.join(clusters, "number").groupBy("number", "cluster").agg(F.min("key").alias("key"))
    chosen = _described(texts.join(some.select("key").distinct(), "key"), words, percent, whole=True).select("number", "shingles")
    sets = materialize(chosen.join(clusters, "number").dropDuplicates(["number"]))
    parts = smallest_reachable(_links(sets, rows, percent, index_shingles)).withColumnsRenamed({"node": "number", "component": "part"})
    return _smallest_keys(described, materialize(parts)).withColumnRenamed("key", key)


def _smallest_keys(described: DataFrame, parts: DataFrame) -> DataFrame:
    """Every document with the smallest key of its component; one without shingles is its own."""
    firsts = described.where("size > 0").groupBy("number").agg(F.min("key").alias("first"))
    joined = materialize(firsts.join(parts, "number", "left").withColumn("part", F.coalesce("part", "number")))
    least = joined.groupBy("part").agg(F.min("first").alias("least"))
    known = joined.join(least, "part").select("number", "least")
    alone: Column = F.when(F.col("size") == 0, F.col("key"))
    return described.select("key", "size", "number").join(known, "number", "left").select(
        "key", F.col("size").alias("n_shingles"), F.coalesce(alone, F.col("least")).alias("component_id"))
