"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike digits and signs, by separators between the
letters and by stretched letters. Each suspicious word is read as a lattice of
the letters it may stand for, and the likeliest path under a character language
model is taken as what was meant. The model counts letter triples over all
documents. Restored words are then scored by word beginnings whose weights are
learned from labelled documents.

A null or empty text has no words; it gets the score of the intercept alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.columns import SLICE_ROWS, per_text, utf8_texts
from staffwise.session import materialize

# At most so many labelled documents are used to learn weights.
TRAINING_DOCUMENTS = 20_000
# A task hands on its counts when it holds so many word beginnings.
HELD_UNITS = 50_000

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
SEPARATORS = ".-_*~'"

# Log-probabilities of the channel: a look-alike, a dropped separator, a sign kept, a letter doubled or stretched.
LOOKALIKE, DROPPED, KEPT, SHORTENED, STRETCHED = -0.5, -0.5, -6.0, -2.0, -1.0

EDGES = ".,;:!?\"'()[]{}<>&%#*$|@=+-_~/\\"
_LETTER, _SIGN, _STRETCHED = re.compile(r"[^\W\d_]"), re.compile(r"[\d@$!|+€£.\-_*~]"), re.compile(r"(.)\1\1")
# Single characters with one separator between them, at least four in a row.
_SPACED = re.compile(r"(?<!\S)(?:\S[ .\-_*]){3,}\S(?!\S)")

SYMBOLS = 28  # word edge, a to z, any other letter
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = np.arange(1, 27)
_CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each symbol after two others, from the letters of all documents.

    Every task sends one count per letter triple it has seen, at most 28 cubed.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for texts in batched(utf8_texts(batch.column(0)), SLICE_ROWS):
                c = _CODES[np.frombuffer(b"  " + b"  ".join(texts) + b" ", np.uint8)]
                total += np.bincount((c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    counts = docs.select(text).mapInArrow(count, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
    total = np.full(SYMBOLS**3, 0.5)
    for row in counts.collect():
        total[row["triple"]] += row["n"]
    total = total.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(total / total.sum(axis=2, keepdims=True))


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def suspicious(word: str) -> bool:
    """Whether a word mixes letters with digits or signs, or has a character three times in a row."""
    return bool(_SIGN.search(word) and _LETTER.search(word) or _STRETCHED.search(word))


def restore(word: str, model: list[list[list[float]]]) -> str:
    """The likeliest letters behind a lower-case word: Viterbi over its lattice of readings."""
    # A path holds its last letters and the path before them, so that long words cost no copies.
    paths = {(0, 0): (0.0, None)}
    for char, run in groupby(word):
        count = len(list(run))
        if char.isalpha():
            options = [(char * min(count, 2), STRETCHED if count > 2 else 0.0)]
            if count > 1:
                options.append((char, STRETCHED if count > 2 else SHORTENED))
        elif char in LOOKALIKES:
            options = [(c * n, LOOKALIKE * count) for c in LOOKALIKES[char] for n in {1, min(count, 2)}]
            options.append((char * count, KEPT))
        else:
            options = [("", DROPPED if char in SEPARATORS else KEPT)]
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, so_far) in paths.items():
            for letters, cost in options:
                p, q, total = a, b, score + cost
                for c in map(_code, letters):
                    total += model[p][q][c]
                    p, q = q, c
                if (p, q) not in following or total > following[p, q][0]:
                    following[p, q] = (total, (so_far, letters))
        paths = following
    path = max(((score + model[a][b][0], so_far) for (a, b), (score, so_far) in paths.items()), key=lambda p: p[0])[1]
    letters = []
    while path:
        path, last = path
        letters.append(last)
    return "".join(reversed(letters))


def units(word: str) -> tuple[str, ...]:
    """What a word is known by: itself and its beginnings of four to six letters."""
    return (f"{word} ", *(word[:n] for n in (4, 5, 6) if len(word) >= n)) if len(word) > 2 else ()


class Reader:
    """The known units in a text; ``known`` maps units to numbers, or is None to return all units."""

    # Words kept with all their units take more memory than those kept with a few numbers.
    CACHED_WORDS, CACHED_NUMBERS = 20_000, 100_000

    def __init__(self, model: np.ndarray, known: dict[str, int] | None = None):
        self.model = model.tolist()
        self.known = known
        self.cache: dict[str, tuple] = {}
        self.most = self.CACHED_WORDS if known is None else self.CACHED_NUMBERS

    def _of_word(self, word: str) -> tuple:
        plain = word.strip(EDGES)
        if suspicious(plain):
            plain = restore(plain, self.model)
        found = units(plain)
        return found if self.known is None else tuple(self.known[u] for u in found if u in self.known)

    def __call__(self, data: bytes) -> set:
        text = data.decode("utf-8", "replace").lower()
        words = set(text.split())
        words.update(re.sub(r"[ .\-_*]", "", m.group()) for m in _SPACED.finditer(text))
        if len(self.cache) > self.most:
            self.cache.clear()
        found, cache = set(), self.cache
        for word in words:
            units_of = cache.get(word)
            if units_of is None:
                units_of = cache[word] = self._of_word(word)
            if units_of:
                found.update(units_of)
        return found


def _unit_counts(clean: Counter, toxic: Counter) -> pa.RecordBatch:
    """In how many clean and toxic documents each unit occurs; one that only clean ones hold here may occur in toxic ones elsewhere."""
    names = list(clean | toxic)
    return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[u] for u in names], pa.int64()) for c in (clean, toxic))],
                                      names=["unit", "clean", "toxic"])


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    known: dict[str, int]
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic."""

        def make():
            reader = Reader(self.letters, self.known)
            return lambda data: float(1 / (1 + np.exp(-self.intercept - self.weights[list(reader(data))].sum())))

        return per_text(make, "double", pa.float64())(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labels`` (``key`` and a 0/1 column ``label``).

    The letter model covers all documents. Weights are fitted on at most
    ``most`` labelled documents, chosen by a hash of their key; copies of a text
    count once, as toxic if any of them is. Rows with a null key or label are ignored.
    """
    letters = letter_model(docs, text)
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key").limit(most)
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("text"))
    train = texts.join(F.broadcast(chosen), F.col("_id") == F.col("_key")).select("text", F.col("_label").alias("label"))
    train = materialize(train.groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("label").alias("label")).drop("h"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        reader = Reader(letters)
        seen = Counter(), Counter()
        for batch in batches:
            for data, toxic in zip(utf8_texts(batch.column(0)), batch.column(1).to_pylist()):
                seen[toxic > 0].update(reader(data))
                if len(seen[0]) + len(seen[1]) > HELD_UNITS:
                    yield _unit_counts(*seen)
                    seen = Counter(), Counter()
        yield _unit_counts(*seen)

    sizes = {r["label"] > 0: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = sizes.get(False, 0) + 1, sizes.get(True, 0) + 1
    rates = F.log((F.col("toxic") + 0.5) / n1) - F.log((F.col("clean") + 0.5) / n0)
    counted = train.select("text", "label").mapInArrow(count, "unit string, clean bigint, toxic bigint")
    counted = counted.groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # The words of the documents learned from are a bounded number.
    names = [r["unit"] for r in counted.where("toxic >= 2").where(rates > 1).orderBy("unit").collect()]
    known = {u: k for k, u in enumerate(names)}

    held = per_text(lambda: (lambda r: lambda data: sorted(r(data)))(Reader(letters, known)), "array<int>", pa.list_(pa.int32()))
    rows = train.select("label", held(F.col("text")).alias("units")).collect()
    weights, intercept = _logistic([r["units"] for r in rows], np.array([r["label"] > 0 for r in rows], float), len(known))
    return ToxicityModel(letters, known, weights, intercept)


def _logistic(rows: list[list[int]], y: np.ndarray, size: int, steps: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression on sets of units, by gradient steps of adapted length.

    Toxic texts are few; each weighs as much more as the square root of how much rarer they are.
    """
    if not len(y) or not size:
        return np.zeros(size), -2.0
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    unit = np.array([u for r in rows for u in r], dtype=int)
    weight = np.where(y > 0, max(1.0, (len(y) - y.sum()) / max(1.0, y.sum())) ** 0.5, 1.0)
    w, pace, speed = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    for step in range(1, steps + 1):
        z = np.bincount(row, w[unit], len(rows)) + w[-1]
        error = (1 / (1 + np.exp(-z)) - y) * weight
        slope = np.append(np.bincount(unit, error[row], size), error.sum()) / weight.sum() + penalty * np.append(w[:-1], 0) / 10
        pace = 0.9 * pace + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        w = w - 0.1 * (pace / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])
