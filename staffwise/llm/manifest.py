"""Merkle manifest of a dataset: proves that a row belongs to it unchanged.

Every row becomes a leaf digest. Within a group (say, a source) the leaves stand
in key order and every three neighbours become one digest, level by level, until
one is left; the groups' digests become the root in the same way.

Digests travel through the tree by time-forward processing. Nodes are numbered
so that parents come after their children, and a node sends its digest to its
parent through a priority queue ordered by number. A second sweep runs the other
way and sends each node the siblings on its way to the root. Trees of any size
are cut into blocks of ``3 ** 8`` leaves. A task sweeps one block at
a time and holds nothing else; what crosses blocks is sorted to its receiver by
Spark, which spills to disk where it must. A group that holds most rows is thus
many blocks.

A null field counts as ``-``. Rows with a null or repeated key have leaves of
their own: nulls come first, rows with equal keys in the order of their digests.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.operators.ranking import global_rank
from staffwise.session import lookup_join, materialize

ARITY = 3
BLOCK_LEVELS = 8
OUT_ROWS = 4096


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else as its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves: int, most: int | None) -> list[int]:
    """How many nodes each level has, up to one node or ``most`` levels above the leaves."""
    widths = [leaves]
    while widths[-1] > 1 if most is None else len(widths) <= most:
        widths.append(-(-widths[-1] // ARITY))
    return widths


def sweep_up(leaves: list[str], most: int | None = None) -> tuple[list[list[str]], str]:
    """The children's digests of every inner node, by level, and the digest of the top."""
    widths = _levels(len(leaves), most)
    firsts = [sum(widths[:k]) for k in range(len(widths))]
    queue = list(enumerate(leaves))  # sorted by number, hence a heap
    children = []
    for level, width in enumerate(widths[1:]):
        received: list[list[str]] = [[] for _ in range(width)]
        for _ in range(widths[level]):
            number, digest = heapq.heappop(queue)
            received[(number - firsts[level]) // ARITY].append(digest)
        for at, digests in enumerate(received):
            heapq.heappush(queue, (firsts[level + 1] + at, _digest("".join(digests))))
        children.append(received)
    return children, queue[0][1]


def sweep_down(children: list[list[list[str]]], above: str) -> list[str]:
    """For every leaf, its siblings on the way to the root. ``above`` holds those beyond the top.

    A path has one part per level, ended by ``/``: the digests left of the node, ``.``, those right of it.
    """
    paths = [above]
    for level in reversed(children):
        below = []
        for digests, path in zip(level, paths):
            for k in range(len(digests)):
                below.append(f"{''.join(digests[:k])}.{''.join(digests[k + 1:])}/{path}")
        paths = below
    return paths


def fold(leaf: str, path: str) -> str:
    """The root that a leaf gives with the siblings on its path."""
    for part in path.split("/")[:-1]:
        leaf = _digest(part.replace(".", leaf))
    return leaf


def _per_block(emit: Callable[[list[dict]], Iterable[tuple]], fields: list[tuple[str, pa.DataType]]):
    """Rows sorted by tree and block go through ``emit`` one block at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, len(batch), OUT_ROWS) for row in batch.slice(start, OUT_ROWS).to_pylist())
        held: list[tuple] = []
        for _, block in groupby(rows, key=lambda r: (r["tree"], r["block"])):
            held.extend(emit(list(block)))
            if len(held) >= OUT_ROWS:
                yield _batch(held, fields)
                held = []
        yield _batch(held, fields)

    return run


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _most(row: dict, levels: int) -> int | None:
    """A tree that fits in one block ends at its top; a block of a larger tree has all its levels."""
    return None if row["size"] <= ARITY**levels else levels


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes at the bottom of each layer of blocks; the last has one node per tree.

    ``nodes`` holds per tree the nodes ``at`` 0 to ``size`` - 1 with their ``digest``. Other columns may follow.
    """
    leaves = ARITY**levels

    def top(block: list[dict]) -> Iterable[tuple]:
        first = block[0]
        _, digest = sweep_up([r["digest"] for r in block], _most(first, levels))
        yield first["tree"], first["block"], -(-first["size"] // leaves), digest

    fields = [("tree", pa.int64()), ("at", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]
    layers = [nodes]
    while True:
        blocks = layers[-1].select("tree", "at", "size", "digest", F.expr(f"at div {leaves}").alias("block"))
        blocks = blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
        layers.append(materialize(blocks.mapInArrow(_per_block(top, fields), "tree bigint, at bigint, size bigint, digest string")))
        if layers[-1].where("size > 1").isEmpty():
            return layers


def _descend(layers: list[DataFrame], above: DataFrame, levels: int, finish: bool = False) -> DataFrame:
    """``tree``, ``at`` and ``path`` of every node of the lowest layer; ``above`` holds each tree's ``path`` beyond its top.

    To ``finish`` is to return what the paths prove instead: ``proof_sha256`` and,
    from the nodes' ``claimed`` digests, ``folded_root``.
    """
    leaves = ARITY**levels

    def paths(block: list[dict]) -> Iterable[tuple]:
        # The block's own path has no position and comes first.
        message, *nodes = block
        children, _ = sweep_up([r["digest"] for r in nodes], _most(nodes[0], levels))
        return [(r["tree"], r["at"], p) for r, p in zip(nodes, sweep_down(children, message["path"]))]

    def proofs(block: list[dict]) -> Iterable[tuple]:
        for row, (tree, at, path) in zip(block[1:], paths(block)):
            yield tree, at, _digest(path.replace(".", "").replace("/", "")), fold(row["claimed"], path)

    known = above.select("tree", F.lit(0).cast("bigint").alias("at"), "path")
    for k, nodes in reversed(list(enumerate(layers[:-1]))):
        last = finish and k == 0
        names = ["tree", "at", "proof_sha256", "folded_root"] if last else ["tree", "at", "path"]
        fields = [(name, pa.int64() if name in ("tree", "at") else pa.string()) for name in names]
        schema = ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'string'}" for name, kind in fields)
        blocks = nodes.withColumn("block", F.expr(f"at div {leaves}"))
        messages = known.select("tree", F.col("at").alias("block"), "path")
        both = blocks.unionByName(messages, allowMissingColumns=True)
        both = both.repartition("tree", "block").sortWithinPartitions("tree", "block", F.asc_nulls_first("at"))
        known = materialize(both.mapInArrow(_per_block(proofs if last else paths, fields), schema))
    return known


def manifest(rows: DataFrame, key: Column, group: Column, leaf: Column, claimed: Column | None = None,
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A digest, proof and check for every row.

    ``leaf`` is a row's digest (see ``row_digest``), ``claimed`` the digest to be
    checked against the manifest, by default the same. Returns ``key``,
    ``group``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256``
    (over the siblings up to the root), ``folded_root`` (what the claimed digest
    gives) and ``verified``.
    """
    base = rows.select(key.alias("key"), group.alias("group"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"))
    ranked = materialize(global_rank(base, ["group", "key", "leaf"], "rank"))
    groups = materialize(ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size")))
    # A group's tree goes by the rank of its first leaf.
    placed = materialize(lookup_join(ranked, groups, ["group"], "inner", null_safe=True, rows=groups.count())
                         .withColumn("at", F.col("rank") - F.col("tree")))
    layers = _climb(placed.select("tree", "at", "size", F.col("leaf").alias("digest"), "claimed"), block_levels)
    subroots = layers[-1].select("tree", F.col("digest").alias("subroot"))

    # The groups' digests are the leaves of one more tree, in the order of the groups.
    order = global_rank(subroots, ["tree"], "at")
    tops = materialize(order.select("tree", "at", "subroot", F.lit(groups.count()).cast("bigint").alias("size")))
    upper = _climb(tops.select(F.lit(0).cast("bigint").alias("tree"), "at", "size", F.col("subroot").alias("digest")), block_levels)
    root = upper[-1].select("digest").first()
    start = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.lit("").alias("path"))
    above = _descend(upper, start if root else start.limit(0), block_levels).select("at", "path")
    above = materialize(tops.join(above, "at").select("tree", "path"))

    proofs = _descend(layers, above, block_levels, finish=True)
    known = lookup_join(placed.join(proofs, ["tree", "at"]), subroots, ["tree"], "inner", rows=groups.count())
    known = known.withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
    return known.select("key", "group", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
