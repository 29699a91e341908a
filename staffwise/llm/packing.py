"""Packing tokenised documents into sequences of fixed length.

Documents become token ids with an end id behind each; only those longer than a
sequence are cut, so that all pieces but the first are full. The plan is made
over the histogram of piece lengths, which has at most one entry per length,
however many documents there are: longest first, each length goes where it
leaves the least room. A plan row places a range of ranks within one length, and
pieces find their place by their rank.

A null or empty text is one piece that holds the end id alone.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.columns import utf8_texts
from staffwise.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# How the byte-pair vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

# The pattern's engine runs out of stack on very long white space, so such runs are merged without it.
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
# Pieces are handed on when they hold so many tokens.
HELD_TOKENS = 1 << 18


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-pair vocabulary held as lines of base64 token and rank."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str, special: bool = True) -> np.ndarray:
    """The ids of a text of any length; ``special`` tells whether ``<|endoftext|>`` in it is the special token."""
    allowed = {SPECIAL} if special else set()

    def plain(part: str) -> np.ndarray:
        return encoding.encode_to_numpy(part, allowed_special=allowed, disallowed_special=())

    parts, done = [], 0
    for run in _LONG_BLANKS.finditer(text):
        # The last white space before a word belongs to the word.
        end = run.end() - (run.end() < len(text))
        parts += [plain(text[done:run.start()]), np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        done = end
    return np.concatenate([*parts, plain(text[done:])]) if parts else plain(text)


def token_pieces(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text",
                 tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``id``, ``piece`` from 0, ``start`` in the document, ``length``,
    ``ids_crc32`` (CRC-32 of the ids as little-endian 32-bit numbers) and, if asked for, ``ids``.

    ``ranks_file`` must be readable on every executor.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for key_value, data in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                ids = np.append(token_ids(encoding, data.decode("utf-8", "replace")), END_ID).astype("<u4")
                ends = range(len(ids) % tokens or tokens, len(ids) + 1, tokens)
                start = 0
                for piece, end in enumerate(ends):
                    part = ids[start:end]
                    rows.append((key_value, piece, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None))
                    start = end
                held += len(ids)
                if held > HELD_TOKENS:
                    yield _piece_batch(rows, with_ids)
                    rows, held = [], 0
            yield _piece_batch(rows, with_ids)

    return docs.select(F.col(key).cast("bigint"), F.col(text)).mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


_PIECE_FIELDS = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]


def _piece_batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    fields = _PIECE_FIELDS if with_ids else _PIECE_FIELDS[:-1]
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, (_, t) in zip(columns, fields)], names=[name for name, _ in fields])


@dataclass(frozen=True)
class Placing:
    """Ranks ``first`` to ``last`` (exclusive) of one length: ``each`` go into every sequence from
    ``sequence`` on, the first of them at ``offset``."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def plan_sequences(histogram: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> list[Placing]:
    """Best fit, longest first, over how many pieces there are of each length.

    ``free`` groups sequences by the room they have left; a whole group is
    filled at a time, so the plan grows with the number of lengths only.
    """
    plan: list[Placing] = []
    free: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    used = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in free:
                bisect.insort(rooms, room)
            free.setdefault(room, []).append((first, count))

    def fill(length: int, done: int, left: int, room: int, first: int, count: int) -> int:
        """Place up to ``left`` pieces into ``count`` like sequences; returns how many were placed."""
        each = room // length
        whole = min(count, left // each)
        rest = left - whole * each if whole < count else 0
        if whole:
            plan.append(Placing(length, done, done + whole * each, first, each, tokens - room))
            leave(room - each * length, first, whole)
        if rest:
            plan.append(Placing(length, done + whole * each, done + whole * each + rest, first + whole, rest, tokens - room))
            leave(room - rest * length, first + whole, 1)
        leave(room, first + whole + bool(rest), count - whole - bool(rest))
        return whole * each + rest

    for length in sorted(histogram, reverse=True):
        done, total = 0, histogram[length]
        while done < total:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-(total - done) // (tokens // length))
                done += fill(length, done, total - done, tokens, used, new)
                used += new
                continue
            room = rooms[at]
            first, count = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            done += fill(length, done, total - done, room, first, count)
    return plan


def pack(pieces: DataFrame, order: list[str], tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset``.

    ``pieces`` needs a column ``length`` (1 to ``tokens``), and ``order`` names
    columns that tell its rows apart. Rows are sorted over the cluster by length
    and ``order``; a length that most pieces share spans many tasks. What comes
    to the driver has one row per length and one per task of that sort.
    """
    spark = pieces.sparkSession
    sorted_rows = materialize(
        pieces.repartitionByRange("length", *order).sortWithinPartitions("length", *order)
        .withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    runs = sorted_rows.groupBy("length", task.alias("_task")).agg(F.min("_at").alias("at"), F.count(F.lit(1)).alias("n")).collect()
    histogram: dict[int, int] = {}
    shifts = []
    for run in sorted(runs, key=lambda r: (r["length"], r["at"])):
        before = histogram.get(run["length"], 0)
        shifts.append((run["length"], run["_task"], before - run["at"]))
        histogram[run["length"]] = before + run["n"]
    shifts_df = spark.createDataFrame(shifts, "length bigint, _task bigint, _shift bigint")
    plan = [(p.length, p.first, p.last, p.sequence, p.each, p.offset) for p in plan_sequences(histogram, tokens)]
    plan_df = spark.createDataFrame(plan, "_length bigint, _first bigint, _last bigint, _sequence bigint, _each bigint, _offset bigint")
    ranked = sorted_rows.withColumn("_task", task).join(F.broadcast(shifts_df), ["length", "_task"])
    ranked = ranked.withColumn("_rank", F.col("_at") + F.col("_shift"))
    placed = ranked.join(F.broadcast(plan_df), F.expr("length = _length AND _rank >= _first AND _rank < _last"))
    nth = F.col("_rank") - F.col("_first")
    return placed.select(
        *[c for c in pieces.columns],
        (F.col("_sequence") + F.expr("(_rank - _first) div _each")).alias("sequence_id"),
        (F.col("_offset") + (nth % F.col("_each")) * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", tokens: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence and, unless left out, its token ``ids``;
    see ``token_pieces`` and ``pack``.

    A sequence is the ``ids`` of its pieces in the order of ``offset``. Rows that
    repeat a key are packed like any other document.
    """
    pieces = token_pieces(docs, ranks_file, key, text, tokens, with_ids)
    if not with_ids:
        return pack(materialize(pieces), ["id", "piece", "ids_crc32"], tokens).withColumnRenamed("id", key)
    pieces = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    # Places are found without the ids, which then move once.
    placed = pack(pieces.drop("ids"), ["id", "piece", "ids_crc32"], tokens)
    whole = placed.hint("shuffle_hash").join(pieces.select("_row", "ids"), "_row")
    return whole.drop("_row").withColumnRenamed("id", key)
