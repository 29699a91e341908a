"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of the 64-bit
hashes of its word shingles have it set. Documents are linked if their
fingerprints differ in few bits; a component is everything reachable by links.

Fingerprints are cut into ``distance + 2`` blocks. Two that differ in at most
``distance`` bits agree in two of the blocks at least, so it is enough to
compare fingerprints that share a pair of blocks. Equal fingerprints are
collapsed before that, and a pair of blocks shared by many different
fingerprints is compared in tiles of bounded size, each of which returns a
spanning set of links, never all pairs.

A null or blank text has fingerprint zero, which is linked like any other. A
repeated key counts as one more copy; rows without a key take no part.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.columns import per_text
from staffwise.operators.components import smallest_reachable
from staffwise.session import lookup_join, materialize

SEED = 42
TILE_ROWS = 4096


def fingerprint(data: bytes, words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number. White space is that of ASCII."""
    parts = data.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    if len(parts) < words:
        hashes = np.array([xxhash.xxh64_intdigest(line, SEED)], dtype=np.uint64)
    else:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
        starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(line)]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[words - 1:])], dtype=np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, words: int = 4) -> Column:
    """SimHash fingerprint of a text over shingles of ``words`` words, as a BIGINT."""
    return per_text(lambda: lambda data: fingerprint(data, words), "bigint", pa.int64())(text)


def _blocks(count: int) -> list[tuple[int, int]]:
    """(offset, width) of ``count`` blocks that cover 64 bits."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _links_in(group: np.ndarray, ids: np.ndarray, distance: int) -> Iterable[tuple[int, int]]:
    """A spanning set of the links among the fingerprints of one group."""
    left = np.arange(len(group))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(group[left] ^ group[here]) <= distance
            for other in left[near]:
                yield int(ids[here]), int(ids[other])
                queue.append(other)
            left = left[~near]


def _compare(distance: int):
    """Rows sorted by block pair and tile become links."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                part = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)])
                held = part if held is None else np.concatenate([held, part])
            if held is None or not len(held):
                continue
            change = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            # The last group may go on in the next batch.
            full = len(held) if batch is None else (change[-1] if len(change) else 0)
            edges = np.concatenate([[0], change[change < full], [full]]) if full else np.array([0])
            found: list[tuple[int, int]] = []
            for k in np.flatnonzero(np.diff(edges) > 1):
                group = held[edges[k]:edges[k + 1]]
                found.extend(_links_in(group[:, 2].view(np.uint64), group[:, 3], distance))
            held = held[full:]
            if found:
                pairs = np.array(found, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return compare


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, distance: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` between the ids of different fingerprints, enough to connect all that are near.

    ``prints`` holds each fingerprint once: ``fingerprint`` and ``id``.
    """
    blocks = _blocks(distance + 2)

    def bits(offset: int, width: int) -> Column:
        return F.shiftrightunsigned("fingerprint", offset).bitwiseAND(F.lit((1 << width) - 1))

    def key(pair) -> Column:
        (o1, w1), (o2, w2) = pair
        return F.shiftleft(bits(o1, w1), w2).bitwiseOR(bits(o2, w2))

    keys = F.array(*[F.shiftleft(key(p), 8).bitwiseOR(F.lit(k)) for k, p in enumerate(combinations(blocks, 2))])
    rows = prints.select(F.explode(keys).alias("shared"), "fingerprint", "id")
    large = rows.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile_rows)
    large = large.select("shared", F.ceil(F.col("n") / tile_rows).cast("bigint").alias("parts"))
    rows = lookup_join(rows, large, ["shared"]).withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
    # Tile (i, j) holds parts i and j of a large group, so every two of its rows meet in one tile.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                        lambda o: F.least(part, o) * F.col("parts") + F.greatest(part, o))
    rows = rows.select("shared", F.explode(tiles).alias("tile"), "fingerprint", "id")
    rows = rows.repartition("shared", "tile").sortWithinPartitions("shared", "tile")
    return rows.mapInArrow(_compare(distance), "a bigint, b bigint")


def _first_rows(prints: DataFrame, distance: int) -> DataFrame:
    """Per ``fingerprint`` the smallest ``row`` of its component, as ``first``."""
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("row").alias("row")))
    # Fingerprints are linked by themselves: two of them may have the same key.
    parts = smallest_reachable(fingerprint_links(classes.select("fingerprint", F.col("fingerprint").alias("id")), distance))
    linked = materialize(classes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint"))
    least = linked.groupBy("component").agg(F.min("row").alias("first"))
    linked = lookup_join(linked, least, ["component"]).select("fingerprint", "first")
    return classes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first", "row").alias("first"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` (BIGINT) and ``component_id``, the smallest key it is linked to.

    Returns the key and these two columns.
    """
    prints = materialize(docs.where(F.col(key).isNotNull()).select(F.col(key).alias("row"), simhash(F.col(text), words).alias("fingerprint")))
    return prints.join(_first_rows(prints, distance), "fingerprint").select(F.col("row").alias(key), "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest key, then the smallest hash of its text.
    Rows without a key stay."""
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    prints = materialize(docs.where(F.col(key).isNotNull()).select(row.alias("row"), simhash(F.col(text), words).alias("fingerprint")))
    found = materialize(prints.join(_first_rows(prints, distance), "fingerprint").groupBy("row", "first").agg(F.count(F.lit(1)).alias("n")))

    def joined(rows: DataFrame, some: DataFrame, how: str) -> DataFrame:
        some = some.select(F.col("row.key").alias("_key"), F.col("row.hash").alias("_hash"))
        return rows.join(some, (rows[key] == some["_key"]) & (F.xxhash64(rows[text]) == some["_hash"]), how)

    kept = joined(docs, found.where("row != first"), "left_anti")
    repeated = found.where("row = first AND n > 1")
    if repeated.isEmpty():
        return kept
    return joined(kept, repeated, "left_anti").unionByName(joined(kept, repeated, "left_semi").dropDuplicates([key, text]))
