"""Finding names a few typing errors apart among the rows of a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

MOST_ERRORS = 2
# Names are indexed by so many first letters, less the letters deleted.
INDEXED_LETTERS = 14
# Pairs handed on at once.
BATCH_PAIRS = 20_000

_WEIGHTS = np.random.default_rng(1).integers(1, 2**63, INDEXED_LETTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (``x``, ``y``) of ``row`` whose ``text`` differs and may be two errors apart, within a ``place``.

    Rows of one place that are compared block by block bear a ``block``; with
    ``across`` only rows of different blocks make a pair. Equal texts are looked up once.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    place, block, across = (rows[c].to_numpy() for c in ("place", "block", "across"))
    text = rows["text"].combine_chunks().dictionary_encode()
    code = text.indices.to_numpy().astype(np.int64)
    _, group = np.unique(place, return_inverse=True)
    _, side = np.unique(block, return_inverse=True)
    _, first, name, copies = np.unique((group * (side.max() + 1) + side) * len(text.dictionary) + code, return_index=True, return_inverse=True, return_counts=True)
    # A name alone in its place has no pair.
    shared = np.flatnonzero(np.bincount(group[first])[group[first]] > 1)
    if not len(shared):
        return
    at = first[shared]
    letters = np.array(text.dictionary.to_pylist(), dtype=f"U{INDEXED_LETTERS}")[code[at]]
    a, b = _sharing_letters(letters.view(np.uint32).reshape(len(at), INDEXED_LETTERS).astype(np.uint64), place[at].view(np.uint64))
    kept = (code[at[a]] != code[at[b]]) & (group[at[a]] == group[at[b]]) & (~across[at[a]] | (block[at[a]] != block[at[b]]))
    a, b = shared[a[kept]], shared[b[kept]]

    by_name, start = np.argsort(name, kind="stable"), np.cumsum(copies) - copies
    ends = np.cumsum(copies[a] * copies[b])
    row = rows["row"].combine_chunks()
    for low in range(0, int(ends[-1]) if len(ends) else 0, BATCH_PAIRS):
        k = np.arange(low, min(low + BATCH_PAIRS, int(ends[-1])))
        p = np.searchsorted(ends, k, side="right")
        nth = k - (ends[p] - copies[a[p]] * copies[b[p]])
        x, y = by_name[start[a[p]] + nth // copies[b[p]]], by_name[start[b[p]] + nth % copies[b[p]]]
        yield pa.RecordBatch.from_arrays([row.take(pa.array(x)), row.take(pa.array(y))], names=["x", "y"])


def _sharing_letters(letters: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``letters`` in one ``place`` that are equal after deleting two letters from each.

    Two texts at most two errors apart become equal when up to two letters are
    deleted from each. Then their first letters do too, as shorter texts end in zeros.
    """
    n, width = letters.shape
    # Sums of the letters before each position, had none, one or two letters before been deleted.
    sums = [np.zeros((width + 1, n), np.uint64) for _ in range(MOST_ERRORS + 1)]
    for gone, total in enumerate(sums):
        for k in range(width):
            total[k + 1] = total[k] + (letters[:, k] * _WEIGHTS[k - gone] if k >= gone else np.uint64(0))
    bits = np.uint64(max(1, int(n - 1).bit_length()))
    number = np.arange(n, dtype=np.uint64)
    keys = []
    for i, j in combinations(range(width), MOST_ERRORS):
        left = sums[0][i] + sums[1][j] - sums[1][i + 1] + sums[2][width] - sums[2][j + 1]
        mixed = (left ^ (left >> np.uint64(29)) ^ place) * np.uint64(0x9E3779B97F4A7C15)
        keys.append((mixed >> bits << bits) | number)
    ordered = np.sort(np.concatenate(keys))
    hashed, row = ordered >> bits, (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    pairs = np.zeros(0, np.int64)
    found, waiting = [], 0
    at, step = np.arange(len(ordered)), 1
    while len(at):
        at = at[at + step < len(ordered)]
        at = at[hashed[at + step] == hashed[at]]
        a, b = row[at], row[at + step]
        found.append(np.unique((np.minimum(a, b) * n + np.maximum(a, b))[a != b]))
        waiting += len(found[-1])
        if waiting > 4_000_000 or not len(at):
            pairs, found, waiting = np.unique(np.concatenate([pairs, *found])), [], 0
        step += 1
    return pairs // n, pairs % n
