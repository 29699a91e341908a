"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from staffwise.llm import manifest as m


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_row(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The top of the nodes and every node's siblings on the way there."""
    paths, owners = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    paths[leaf] += "".join(nodes[j] for j in run if j != k)
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 4, "a": 1, "b": 31, "c": 2, "È": 10, "z": 3}
    rows = [(i, s, f"text {i}\nè" if i % 5 else None) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id BIGINT, source STRING, text STRING, tree STRING, at INT").repartition(4)
    leaf = m.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    changed = m.row_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    got = {r.key: r for r in m.manifest(docs, F.col("doc_id"), F.col("source"), leaf, changed, levels).collect()}
    groups = {s: [r for r in rows if r[1] == s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    trees = {s: plain_tree([plain_row(*r) for r in part]) for s, part in groups.items()}
    root, upper = plain_tree([t[0] for t in trees.values()])
    assert len(got) == len(rows)
    for (s, part), above in zip(groups.items(), upper):
        for r, path in zip(part, trees[s][1]):
            row = got[r[0]]
            assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (plain_row(*r), trees[s][0], root, digest(path + above))
            assert row.verified == (r[0] % 2 == 1 or r[2] is None) == (row.folded_root == root)


def test_odd_rows_have_leaves_of_their_own(spark):
    # Repeated rows, null keys and a row of nulls.
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (None, None, None), (2, "b", "long " * 100_000)], "doc_id BIGINT, source STRING, text STRING")
    leaf = m.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = m.manifest(docs, F.col("doc_id"), F.col("source"), leaf).collect()
    assert len(found) == 6 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert m.manifest(docs.limit(0), F.col("doc_id"), F.col("source"), leaf).count() == 0
    one = m.manifest(docs.where("doc_id = 2"), F.col("doc_id"), F.col("source"), leaf).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")
