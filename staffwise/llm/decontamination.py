"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: words in lower case, with a typed placeholder for every
number, name and unit. Numbers may be written out, and neighbouring names or
numbers are one, so "Mary Smith" has the placeholder of "Bob". Windows of template words are hashed and joined with
those of the benchmark. A re-parameterised question keeps the template and
swaps values consistently, so where windows line up, every value of the
question must stand for the same value throughout the document's passage.

Windows of the plain words are hashed and joined too, as other capitals or
punctuation give a copy another template. A question shorter than a window is
looked for as a whole, in its own words only.

A null text is empty. Rows without a key take no part.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.columns import utf8_texts
from staffwise.llm.words import Words, grouped, read_words, run_hashes
from staffwise.session import materialize

WINDOW_WORDS = 8
# Share of a question's words that matching windows must cover.
COVERAGE = 0.5
# With so many benchmark windows or fewer, tasks drop windows that the benchmark lacks before the join.
FILTER_WINDOWS = 4_000_000

UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers
mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes ml l litre litres liter liters gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degrees mph kmh watt watts volt volts
""".split())

NUMBER_WORDS = frozenset("""
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split())

# Capitalised words that open a sentence and are no names.
OPENERS = frozenset("""
a an the this that these those i he she it we you they his her its our your their my there here
and or but so if then when while after before because since until although though as at by for from in into of on to with without under over between
how what which who whom whose why where is are was were do does did has have had can could will would should may might must let
each every some any no not all both many most such only also now today yesterday tomorrow suppose given find calculate
""".split())

NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))

# Apostrophes and invisible characters do not part a word.
JOINING = "'\u2018\u2019\u02bc\uff07"

WINDOWS = "key bigint, position int, place int, length int, window bigint, slots array<string>"


def _hashes(words: frozenset[str]) -> np.ndarray:
    return np.sort(read_words([w.encode() for w in sorted(words)]).hashes)


_UNIT_HASHES, _NUMBER_HASHES, _OPENER_HASHES = map(_hashes, (UNITS, NUMBER_WORDS, OPENERS))


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """What each character up to U+1FFFF counts as: punctuation as a blank, letters beyond ASCII in lower case."""
    table = np.arange(0x20000, dtype="<u4")
    for code in range(128, len(table)):
        character = chr(code)
        kind, lower = unicodedata.category(character), character.lower()
        if kind == "Cf" or character in JOINING:
            table[code] = ord("'")
        elif kind[0] in "PSZ":
            table[code] = ord(" ")
        elif len(lower) == 1:
            table[code] = ord(lower)
    return table


def without_marks(data: bytes) -> bytes:
    """A text whose words do not depend on its punctuation. ASCII capitals stay, as they tell names."""
    if not data.isascii():
        codes = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        table = _folded()
        codes = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)
        data = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
    return data.replace(b"'", b"")


def template_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The templates' words, as hashes or placeholders, and the word at which each begins.

    Numbers are words with a digit and written-out ones, units follow a number, and
    names are capitalised words other than those that open sentences.
    """
    codes = words.hashes.copy()
    codes[words.capitalised() & ~np.isin(words.hashes, _OPENER_HASHES)] = NAME
    numbers = np.flatnonzero(words.with_digit() | np.isin(words.hashes, _NUMBER_HASHES))
    behind = numbers[numbers + 1 < len(codes)] + 1
    codes[behind[np.isin(words.hashes[behind], _UNIT_HASHES)]] = UNIT
    codes[numbers] = NUMBER
    goes_on = np.zeros(len(codes), bool)
    goes_on[1:] = (codes[1:] == codes[:-1]) & (codes[1:] <= NAME) & (words.text[1:] == words.text[:-1])
    begins = np.flatnonzero(~goes_on)
    return codes[begins], begins


def text_windows(texts: DataFrame, key: str, text: str, words: int = WINDOW_WORDS, wanted: np.ndarray | None = None,
                 shorter: list[int] | None = None) -> DataFrame:
    """The template and plain windows of every text, or only those whose hash is in ``wanted``.

    ``position`` is the window's first word, from 0, and ``place`` where it lies
    among the words of the template, for a plain window the same; ``length`` is how
    many words the text has, ``slots`` holds a template window's numbers, names and
    units in order. Plain
    windows also have the lengths in ``shorter``; without it, a text of fewer
    than ``words`` words is one window.
    """
    wanted = None if wanted is None else np.sort(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        if wanted is not None:
            # A bit table answers for most windows before the exact search.
            likely = np.zeros(1 << 20, bool)
            likely[wanted & (len(likely) - 1)] = True
        for batch in batches:
            for keys, group in grouped(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                read = read_words([without_marks(t) for t in group])
                codes, begins = template_codes(read)
                # Where each text's template begins.
                first = np.searchsorted(begins, read.first)
                text = read.text[begins]
                count = max(0, len(codes) - words + 1)
                template = np.flatnonzero(text[:count] == text[words - 1:words - 1 + count])
                plain = run_hashes(read.hashes, words).view(np.int64)
                at = read.runs(words)
                # A window without numbers, names and units is its own template.
                filled = np.concatenate([[0], np.cumsum(np.isin(np.arange(len(read.hashes)), begins[codes > UNIT], invert=True))])
                kinds = [(template, run_hashes(codes, words).view(np.int64), True), (at[filled[at + words] > filled[at]], plain, False)]
                for length in range(1, words) if shorter is None else shorter:
                    at = read.runs(length)
                    if shorter is None:
                        at = at[np.diff(read.first)[read.text[at]] == length]
                    kinds.append((at, run_hashes(read.hashes, length).view(np.int64), False))
                ends = np.append(begins[1:], len(read.hashes))
                rows = []
                for at, hashes, is_template in kinds:
                    if wanted is not None:
                        at = at[likely[hashes[at] & (len(likely) - 1)]]
                        at = at[np.isin(hashes[at], wanted)]
                    for i in at.tolist():
                        word = int(begins[i]) if is_template else i
                        t = int(read.text[word])
                        place = i - int(first[t]) if is_template else word - int(read.first[t])
                        slots = [read.data[read.starts[begins[j]]:read.ends[ends[j] - 1]].decode("utf-8", "replace").lower()
                                 for j in range(i, i + words) if codes[j] <= UNIT] if is_template else []
                        rows.append((keys[t], word - int(read.first[t]), place, int(read.first[t + 1] - read.first[t]), int(hashes[i]), slots))
                if rows:
                    yield _batch(rows)

    return texts.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), F.col(text)).mapInArrow(run, WINDOWS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["key", "position", "place", "length", "window", "slots"])


def _covered(positions: Column, words: Column) -> Column:
    """How many words the windows at the given positions cover together."""
    ordered = F.array_sort(positions)
    gaps = F.zip_with(F.slice(ordered, F.lit(2), F.size(ordered)), ordered, lambda b, a: F.least(b - a, words))
    # The last position has no follower: its gap is null and counts as a whole window.
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, words))


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                       item_text: str = "text", words: int = WINDOW_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """``(key, item_key, coverage)`` for every document that holds at least ``coverage`` of a question."""
    asked = materialize(text_windows(benchmark, item_key, item_text, words))
    wanted = asked.select("window").distinct().limit(FILTER_WINDOWS + 1).toPandas()["window"].to_numpy(np.int64)
    shorter = sorted(r["length"] for r in asked.where(F.col("length") < words).select("length").distinct().collect())
    found = text_windows(docs, key, text, words, wanted if len(wanted) <= FILTER_WINDOWS else None, shorter)
    asked = asked.select(F.col("key").alias("item"), F.col("position").alias("at"), F.col("place").alias("item_place"), F.col("length").alias("item_words"), "window",
                         F.col("slots").alias("item_slots"))
    if len(wanted) <= FILTER_WINDOWS // 40:
        asked = F.broadcast(asked)
    pairs = found.join(asked, "window").withColumn("swaps", F.arrays_zip("item_slots", "slots"))
    # One alignment: windows of a document and a question that lie equally far apart in their templates.
    aligned = pairs.groupBy("key", "item", "item_words", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("at").alias("places"), F.array_distinct(F.flatten(F.collect_set("swaps"))).alias("swaps"))
    consistent = F.size("swaps") == F.size(F.array_distinct("swaps.item_slots"))
    whole = aligned.where(consistent).groupBy("key", "item", "item_words").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    share = _covered(F.col("places"), F.least(F.lit(words), F.col("item_words"))) / F.col("item_words")
    return whole.select(F.col("key").alias(key), F.col("item").alias(item_key), share.alias("coverage")).where(F.col("coverage") >= coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark question. Rows without a key stay."""
    found = find_contamination(docs, benchmark, key, text).select(F.col(key).alias("_found")).distinct()
    return docs.join(found, docs[key] == found["_found"], "left_anti")
