"""Documents linked by shared shingles, against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from staffwise.llm.set_join import jaccard_components, part_keys, spanning_links


def plain_set(text):
    parts = (text or "").encode().lower().split()
    return {tuple(parts[k:k + 3]) for k in range(max(1, len(parts) - 2))} if parts else set()


def components(sets, percent=90):
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and part[a] != part[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    return part


def varied(choose, base, changes):
    out = list(base)
    for _ in range(changes):
        at = choose.randrange(len(out))
        out[at:at + choose.randint(0, 1)] = [str(choose.random())] * choose.randint(0, 2)
    return " ".join(out)


@pytest.mark.parametrize("index_shingles", [1 << 20, 500])
def test_components_equal_all_pairs(spark, index_shingles):
    choose = random.Random(8)
    texts = [None, "", " \t", "one", "ONE", "two words", "two  words ", "a b c", "A b c", "same " * 5000, "same " * 4]
    for size in (12, 30, 60, 100):
        base = [str(choose.random()) for _ in range(size)]
        texts += [varied(choose, base, choose.randint(0, 3)) for _ in range(12)]
        # Each text of the chain is close to the next one only.
        texts += [" ".join(base[2:] + [f"{size} {k}" for k in range(n)]) for n in range(0, 12, 2)]
    docs = spark.createDataFrame([(i * 3, t, "x", 1) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, number STRING, part INT").repartition(3)
    sets = {i * 3: plain_set(t) for i, t in enumerate(texts)}
    expected = components(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, index_shingles=index_shingles).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert len(set(expected.values())) < len(texts) - 20


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a b c d"), (1, "e f g h"), (2, "E F G H"), (2, "E F G H"), (None, "a b c d"), (3, None)]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert jaccard_components(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


@pytest.mark.parametrize("percent", [80, 90, 97])
def test_linked_sets_share_a_part_and_are_found(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 200, 700]:
        first = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        sets = [first]
        for _ in range(4):
            kept = rng.random(len(first)) > rng.random() * 0.15
            sets.append(np.unique(np.concatenate([first[kept], rng.integers(0, 1 << 63, rng.integers(0, size // 9 + 1), np.uint64)])))
        sets = [s for s in sets if len(s)]
        plain = {i: set(s.tolist()) for i, s in enumerate(sets)}
        for i, a in plain.items():
            for j, b in plain.items():
                if a != b and 100 * len(a & b) >= percent * len(a | b):
                    assert np.intersect1d(part_keys(sets[i], percent), part_keys(sets[j], percent)).size
        part = {i: i for i in plain}
        for a, b in spanning_links(sets, percent):
            part = {k: min(part[a], part[b]) if v in (part[a], part[b]) else v for k, v in part.items()}
        assert part == components(plain, percent)
