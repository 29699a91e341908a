"""Passages that occur more than once, in several documents or in one, found with a sparse suffix array.

Only some suffixes of a document are kept: in every eight neighbouring places,
the one whose next words hash lowest. The choice depends on content alone, so
two documents that share a passage keep the same places in it. The kept suffixes
are sorted over the cluster by a hash of their first 44 words; neighbours with
equal hashes are aligned, and their matches are extended word by word to the
left and right in the texts themselves. Where a document has the same start
again, one place per document is sorted; the others are then aligned with the
document that the first was, or else with the place before them.

Every passage of 51 or more words that two documents share is found, and no
shorter one is reported. Within one document, copies lie at
least 44 words apart, so a short phrase said over and over is none. Words are compared in lower case
without punctuation. A null text is empty; rows without a key take no part.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.llm.columns import utf8_texts
from staffwise.llm.words import grouped, read_words, run_hashes
from staffwise.session import lookup_join, materialize

# Shorter passages are found by chance only and are not reported.
REPORTED_WORDS = 51
MATCH_WORDS = 44
SPACING = 8
# Words whose hash decides which suffixes are kept.
CHOICE_WORDS = 4

SUFFIXES = "start bigint, id bigint, place int, earlier int"
LINKS = "start bigint, id bigint, place int, before_id bigint, before_place int"
PASSAGES = "id bigint, first bigint, last bigint, n_words int, other_id bigint, other_first bigint, other_last bigint"


def _spread(places: list[int]) -> Iterable[tuple[int, int]]:
    """(index, index of the one before) of the later places of one start. Where they lie close, as in a
    phrase said over and over, some are left out, but matches from the rest still cover everything."""
    at = 0
    while at < len(places) - 1:
        before, at = at, max(at + 1, bisect_left(places, places[at] + MATCH_WORDS) - 1)
        yield at, before


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """(hash of the first words, document, place, earlier place of the same start) of the suffixes that are kept."""
    for batch in batches:
        for keys, group in grouped(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
            words = read_words(group)
            places = words.runs(MATCH_WORDS)
            starts = run_hashes(words.hashes, MATCH_WORDS)[places]
            order = run_hashes(words.hashes, CHOICE_WORDS)[places]
            text = words.text[places]
            if len(places) < SPACING:
                continue
            lowest = np.lib.stride_tricks.sliding_window_view(order, SPACING).argmin(axis=1) + np.arange(len(order) - SPACING + 1)
            lowest = lowest[text[:len(lowest)] == text[SPACING - 1:]]
            kept = np.unique(lowest)
            kept = kept[np.lexsort((kept, starts[kept], text[kept]))]
            new = np.ones(len(kept), bool)
            new[1:] = (text[kept][1:] != text[kept][:-1]) | (starts[kept][1:] != starts[kept][:-1])
            place = (places[kept] - words.first[text[kept]]).astype(np.int32)
            edges = np.append(np.flatnonzero(new), len(kept))
            later = [(a + i, a + j) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 for i, j in _spread(place[a:b].tolist())]
            at, before = np.array(later, np.int64).reshape(-1, 2).T
            rows = np.concatenate([edges[:-1], at])
            earlier = np.concatenate([np.zeros(len(edges) - 1, np.int32), place[before]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(starts[kept[rows]].view(np.int64)), pa.array(np.array(keys, np.int64)[text[kept[rows]]]), pa.array(place[rows]),
                 pa.array(earlier, mask=np.arange(len(rows)) < len(edges) - 1)], names=["start", "id", "place", "earlier"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Sorted suffixes that begin like the one before them. The first and last of a task are returned
    without a predecessor, to be compared with those of other tasks."""
    names = ["start", "id", "place", "before_id", "before_place"]
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(k).to_numpy() for k in range(3)]
        if last is None:
            yield pa.RecordBatch.from_arrays([pa.array(r[:1]) for r in rows] + [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32())], names=names)
        else:
            rows = [np.concatenate([a, b]) for a, b in zip(last, rows)]
        at = np.flatnonzero(rows[0][1:] == rows[0][:-1]) + 1
        at = at[rows[1][at] != rows[1][at - 1]]
        yield pa.RecordBatch.from_arrays([pa.array(r[at]) for r in rows] + [pa.array(r[at - 1]) for r in rows[1:]], names=names)
        last = [r[-1:] for r in rows]
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in last] + [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32())], names=names)


def _extend(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Aligned places of two documents, or of one with itself, become passages, each reported for both sides."""
    for batch in batches:
        rows: list[tuple] = []
        ids, others, places = (batch.column(k).to_pylist() for k in range(3))
        for id_, other, found, a, b in zip(ids, others, places, utf8_texts(batch.column(3)), utf8_texts(batch.column(4))):
            one, two = read_words([a]), read_words([b])
            for shift, aligned in groupby(sorted((p["shift"], p["place"]) for p in found), lambda p: p[0]):
                low, high = max(0, shift), min(len(one.starts), len(two.starts) + shift)
                same = one.hashes[low:high] == two.hashes[low - shift:high - shift]
                breaks = np.flatnonzero(~same) + low
                done = -1
                for _, place in aligned:
                    if place < done:
                        continue
                    k = int(np.searchsorted(breaks, place))
                    first = int(breaks[k - 1]) + 1 if k else low
                    done = int(breaks[k]) if k < len(breaks) else high
                    if done - first >= REPORTED_WORDS:
                        spans = [_span(one, first, done), _span(two, first - shift, done - shift)]
                        rows.append((id_, *spans[0], done - first, other, *spans[1]))
                        rows.append((other, *spans[1], done - first, id_, *spans[0]))
        if rows:
            types = [pa.int64()] * 3 + [pa.int32()] + [pa.int64()] * 3
            names = ["id", "first", "last", "n_words", "other_id", "other_first", "other_last"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _span(words, first: int, end: int) -> tuple[int, int]:
    """Code points from the start of a word to the end of the last one before ``end``."""
    a, b = int(words.starts[first]), int(words.ends[end - 1])
    start = len(words.data[:a].decode("utf-8", "replace"))
    return start, start + len(words.data[a:b].decode("utf-8", "replace"))


def _later_links(later: DataFrame, links: DataFrame) -> DataFrame:
    """Links for the later places of a start in a document: to another document that has it, or to the earlier place."""
    def end(id_: str, place: str) -> Column:
        return F.struct(F.col(id_).alias("id"), F.col(place).alias("place"))

    both = links.select("start", "id", end("before_id", "before_place").alias("by")).union(links.select("start", "before_id", end("id", "place")))
    by = lookup_join(both, later.select("start", "id").distinct(), ["start", "id"], how="left_semi").groupBy("start", "id").agg(F.min("by").alias("by"))
    pairs = later.join(by, ["start", "id"], "left").select("start", end("id", "place").alias("a"), F.coalesce("by", end("id", "earlier")).alias("b"))
    pairs = pairs.where((F.col("a.id") != F.col("b.id")) | (F.col("a.place") - F.col("b.place") >= MATCH_WORDS))
    pairs = pairs.select("start", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.select("start", "a.id", "a.place", F.col("b.id").alias("before_id"), F.col("b.place").alias("before_place"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's passages that occur again, there or in another one, with one place where they recur.

    Returns the key, ``first`` and ``last`` (code points, end exclusive),
    ``n_words``, ``other_id``, ``other_first`` and ``other_last``.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    suffixes = materialize(texts.mapInArrow(_suffixes, SUFFIXES))
    order = ["start", "id", "place"]
    firsts = suffixes.where("earlier IS NULL").drop("earlier")
    links = materialize(firsts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, LINKS))
    # Two rows per task of the sort are left: the ends of its range.
    ends = Window.orderBy(*order)
    ends = links.where("before_id IS NULL").select(
        *order, F.when(F.lag("start").over(ends) == F.col("start"), F.lag("id").over(ends)).alias("before_id"), F.lag("place").over(ends).alias("before_place"))
    links = links.where("before_id IS NOT NULL").unionByName(ends.where("before_id != id"))
    links = links.unionByName(_later_links(suffixes.where("earlier IS NOT NULL"), links))
    aligned = materialize(links.groupBy("id", F.col("before_id").alias("other")).agg(
        F.collect_set(F.struct((F.col("place") - F.col("before_place")).alias("shift"), "place")).alias("places")))
    involved = aligned.select("id").union(aligned.select("other")).distinct()
    shared = materialize(lookup_join(texts, involved, ["id"], how="left_semi"))
    pairs = aligned.join(shared, "id").join(shared.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other")
    found = pairs.select("id", "other", "places", "text", "other_text").mapInArrow(_extend, PASSAGES)
    return found.withColumnRenamed("id", key)
