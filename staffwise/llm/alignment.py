"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into tokens that end at known bytes. Places where
tokens of both end cut the text into groups; two tokens are linked if their
bytes overlap. Most groups hold one token of each, so the search compares the
lists of ends at the current index shift over ever longer stretches and jumps
over all that agree. Where they part, the group is resolved token by token,
which gives the new shift.

How often a pair of tokens is linked over the whole corpus tells which token of
one vocabulary stands for which of the other. The commonest pairs, a bounded
number, are sent to all tasks; all others are joined.

A text that is null or empty, or that one of the tokenizers does not give back
byte by byte, has no tokens. Every row counts as a document of its own, also if
its key is null or repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.columns import utf8_texts
from staffwise.llm.packing import load_encoding, token_ids
from staffwise.session import materialize

# So many of the commonest pairs are sent to every task.
COMMON_PAIRS = 100_000
# Texts are aligned together until they have so many bytes.
GROUP_BYTES = 1 << 20


class ByteTokens:
    """Byte-pair tokens of a text with a space in front."""

    def __init__(self, ranks_file: str):
        self.encoding = load_encoding(ranks_file)
        self.pieces = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [token_ids(self.encoding, " " + t, special=False) for t in texts]


class PieceTokens:
    """SentencePiece tokens of a text, which the model itself begins with a space."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@dataclass(frozen=True)
class Alignment:
    """Links as token numbers on both sides, and for every token whether a group ends with it."""

    a: np.ndarray
    b: np.ndarray
    closes_a: np.ndarray
    closes_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two rising lists of token ends whose last entries are equal."""
    a, b = ends_a.astype(np.int64).tobytes(), ends_b.astype(np.int64).tobytes()
    at_a, at_b = memoryview(a).cast("q"), memoryview(b).cast("q")
    size, count = at_a.itemsize, len(at_a)
    i = j = 0
    links_a: list[int] = []
    links_b: list[int] = []
    inner_a: list[int] = []
    inner_b: list[int] = []
    while i < count:
        # Both lists go on alike for a stretch: double its length until they differ, then halve it.
        length, growing = 1, True
        while length:
            if a[size * i:size * (i + length)] == b[size * j:size * (j + length)]:
                i += length
                j += length
                if i >= count:
                    break
                length = length * 2 if growing else length // 2
            else:
                growing, length = False, length // 2
        if i >= count:
            break
        x, y = at_a[i], at_b[j]
        while x != y:
            links_a.append(i)
            links_b.append(j)
            if x < y:
                inner_a.append(i)
                i += 1
                x = at_a[i]
            else:
                inner_b.append(j)
                j += 1
                y = at_b[j]
        links_a.append(i)
        links_b.append(j)
        i += 1
        j += 1
    single_a, single_b = np.ones(len(at_a), bool), np.ones(len(at_b), bool)
    closes_a, closes_b = single_a.copy(), single_b.copy()
    single_a[links_a] = single_b[links_b] = False
    closes_a[inner_a] = closes_b[inner_b] = False
    return Alignment(np.concatenate([np.flatnonzero(single_a), np.array(links_a, np.int64)]),
                     np.concatenate([np.flatnonzero(single_b), np.array(links_b, np.int64)]), closes_a, closes_b)


class Aligner:
    """Aligned tokens of many texts at a time."""

    def __init__(self, ranks_file: str, model_file: str):
        self.first, self.second = ByteTokens(ranks_file), PieceTokens(model_file)
        self.sizes = [np.array([len(p) for p in t.pieces]) for t in (self.first, self.second)]
        # Each id as text, followed by what stands inside a group and at the end of its side.
        self.names = [np.array([f"{i}{sign}" for sign in signs for i in range(len(t.pieces))], object)
                      for t, signs in ((self.first, ",|"), (self.second, ",;"))]

    def __call__(self, texts: list[bytes]) -> dict[str, pa.Array]:
        plain = [t.decode("utf-8", "replace") for t in texts]
        tokens = []
        for text, a, b in zip(texts, self.first(plain), self.second(plain)):
            whole = b" " + text
            same = text and all(b"".join([t.pieces[i] for i in ids.tolist()]) == whole for t, ids in ((self.first, a), (self.second, b)))
            tokens.append((a, b) if same else (a[:0], b[:0]))
        ids = [np.concatenate([np.zeros(0, np.int64), *(t[side] for t in tokens)]).astype(np.int64) for side in (0, 1)]
        # The first token of each text on both sides; texts are aligned in one go, as all end at common bytes.
        starts = [np.cumsum([0, *(len(t[side]) for t in tokens)]) for side in (0, 1)]
        found = align(*(np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)))
        groups = np.concatenate([[0], np.cumsum(found.closes_a)])[starts[0]]
        text_of = np.searchsorted(starts[0], found.a, "right") - 1
        links = np.bincount(text_of, minlength=len(texts))
        pairs, times = np.unique(text_of << 40 | ids[0][found.a] * len(self.second.pieces) + ids[1][found.b], return_counts=True)
        offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) << 40), pa.int32())
        return {
            "n_a": pa.array(np.diff(starts[0])), "n_b": pa.array(np.diff(starts[1])), "n_groups": pa.array(np.diff(groups)), "n_links": pa.array(links),
            "groups_sha256": pa.array(self._digests(ids, starts, found), pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs & (1 << 40) - 1)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        }

    def _digests(self, ids: list[np.ndarray], starts: list[np.ndarray], found: Alignment) -> list[str]:
        """Per text the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2``."""
        last_a, last_b = np.flatnonzero(found.closes_a), np.flatnonzero(found.closes_b)
        in_group_a, in_group_b = (np.cumsum(c) - c for c in (found.closes_a, found.closes_b))
        # A group's tokens of the second side follow those of the first.
        names = np.empty(len(ids[0]) + len(ids[1]), object)
        names[np.arange(len(ids[0])) + np.concatenate([[0], last_b + 1])[in_group_a]] = self.names[0][ids[0] + found.closes_a * len(self.first.pieces)]
        names[np.arange(len(ids[1])) + last_a[in_group_b] + 1] = self.names[1][ids[1] + found.closes_b * len(self.second.pieces)]
        cuts = (starts[0] + starts[1]).tolist()
        return [hashlib.sha256("".join(names[s:e].tolist())[:-1].encode()).hexdigest() if e > s else "" for s, e in zip(cuts, cuts[1:])]


def _by_size(texts: Iterable[bytes]) -> Iterable[list[bytes]]:
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > GROUP_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"


def aligned_texts(docs: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the size of its alignment, a checksum of its groups, and its distinct linked ``pairs`` with
    how many ``times`` each is linked. A pair is the first id times the size of the second vocabulary, plus the second id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        aligner = Aligner(ranks_file, model_file)
        for batch in batches:
            done = 0
            for texts in _by_size(utf8_texts(batch.column(1))):
                found = aligner(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *found.values()], names=["id", *found])
                done += len(texts)

    return docs.select(F.col(key).cast("bigint").alias("id"), F.col(text)).mapInArrow(run, f"id bigint, {ALIGNED}").withColumnRenamed("id", key)


def linked_pairs(aligned: DataFrame, second_size: int) -> DataFrame:
    """Every ``pair`` with ``n``, how many documents hold it linked, and whether that is the ``best`` of its first id."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    first = F.expr(f"pair div {second_size}")
    # One row per id of the first vocabulary.
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return materialize(counts.withColumn("first", first).join(F.broadcast(most), "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def align_tokenizers(docs: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text", common: int = COMMON_PAIRS) -> DataFrame:
    """Per document the size of its alignment and how typical it is of the corpus.

    ``n_best`` counts the links to the partner that a token most often has,
    ``count_sum`` adds up over all links how many documents hold the same one.
    """
    size = sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size()
    aligned = materialize(aligned_texts(docs, ranks_file, model_file, key, text).withColumn("_row", F.monotonically_increasing_id()))
    pairs = linked_pairs(aligned, size)
    frequent = F.broadcast(materialize(pairs.orderBy(F.desc("n"), "pair").limit(common)))
    links = aligned.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    sums = summed(links.join(frequent, "pair")).unionByName(summed(links.join(frequent, "pair", "left_anti").join(pairs, "pair")))
    sums = sums.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "_row", "left").select(
        key, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"), "groups_sha256")
