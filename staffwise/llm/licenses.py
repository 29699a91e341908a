"""Finding license notices in texts, also when they are slightly misspelt.

A text is reduced to its lower-case words. Known phrases are looked up word for
word. Longer notices may differ by a few characters: a notice with at most k
edits, cut into k + 1 pieces, holds at least one piece unchanged, so an exact
search for all pieces finds every candidate. The ``regex`` library then matches
the notice around each candidate within the allowed number of errors.

A null text is empty: no words, no labels, score 0.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.columns import per_text

# Phrases found word for word, and the license each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices found with small differences, as lower-case words, and the license each stands for.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc-by",
    "licensed under a creative commons attribution": "cc-by",
    "spdx license identifier": "",
}

# Words behind some notices tell which license is meant. They must stand there as they are; the first that fits adds
# what is beside it to the label.
_TERMS = {" nc| non ?commercial": "-nc", " sa| share ?alike": "-sa", " nd| no ?deriv[a-z]*": "-nd"}
_IDENTIFIERS = {" mit": "mit", " apache": "apache", " agpl": "agpl", " lgpl": "lgpl", " gpl": "gpl", " bsd": "bsd", " mpl": "mpl", " cc by": "cc-by",
                " cc0": "cc0", " isc": "isc", " [^ ]+": "other"}
DETAILS = {
    "licensed under cc by": [_TERMS, _TERMS],
    "licensed under a creative commons attribution": [_TERMS, _TERMS],
    "spdx license identifier": [_IDENTIFIERS, _TERMS, _TERMS],
}

# One allowed edit for so many characters of a notice.
CHARACTERS_PER_EDIT = 12

# Lower-cases A-Z; keeps digits, letters and all non-ASCII bytes; everything else separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = ("struct<n_words:bigint,phrases:array<struct<label:string,word:bigint>>,"
         "notices:array<struct<label:string,first_word:bigint,last_word:bigint,errors:int,similarity:double>>>")
_ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                    ("errors", pa.int32()), ("similarity", pa.float64())]))),
])


@dataclass
class LicenseFinder:
    phrases: dict[str, str] = field(default_factory=lambda: PHRASES)
    notices: dict[str, str] = field(default_factory=lambda: NOTICES)

    def __post_init__(self):
        self.needles = [(f" {p} ".encode(), label) for p, label in self.phrases.items()]
        self.patterns, seeds = [], {}
        for k, (notice, label) in enumerate(self.notices.items()):
            edits = len(notice) // CHARACTERS_PER_EDIT
            self.patterns.append((regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits}}}"), notice, label, edits, Counter(notice).items()))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((k, a))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def __call__(self, data: bytes) -> dict:
        words = data.translate(_FOLD).split()
        line = b" " + b" ".join(words) + b" "
        phrases = []
        for needle, label in self.needles:
            at, counted, word = line.find(needle), 0, 0
            while at >= 0:
                word += line.count(b" ", counted, at)
                counted = at
                phrases.append({"label": label, "word": word})
                at = line.find(needle, at + 1)
        return {"n_words": len(words), "phrases": phrases, "notices": self._near(line.decode("utf-8", "replace"))}

    def _near(self, line: str) -> list[dict]:
        covered: dict[int, int] = {}
        tried: dict[int, int] = {}
        best: dict[tuple[int, int], tuple] = {}
        for last, (length, places) in self.seeds.iter(line):
            for k, offset in places:
                pattern, notice, label, edits, letters = self.patterns[k]
                begins = last + 1 - length - offset
                if begins < covered.get(k, -1) or begins == tried.get(k):
                    continue
                tried[k] = begins
                first, end = max(0, begins - edits), begins + len(notice) + edits
                # Every character that the place lacks costs an edit, and counting is far cheaper than matching.
                if sum(max(0, n - line.count(c, first, end)) for c, n in letters) > edits:
                    continue
                m = pattern.search(line, first, end)
                if m:
                    covered[k] = m.end() - edits
                    errors = sum(m.fuzzy_counts)
                    label = _detailed(notice, label, line, m.end())
                    best[k, m.start()] = (m.start(), m.end(), label, errors, 1 - errors / len(notice))
        out, counted, word = [], 0, 0
        for a, b, label, errors, similarity in sorted(found for found in best.values() if found[2]):
            a += len(line[a:b]) - len(line[a:b].lstrip())
            word += line.count(" ", counted, a)
            counted = a
            out.append({"label": label, "first_word": word - 1, "last_word": word - 1 + line[a:b].rstrip().count(" "),
                        "errors": errors, "similarity": similarity})
        return out


def _detailed(notice: str, label: str, line: str, at: int) -> str:
    """The label of a notice that ends at ``at``, with what the words behind it add."""
    for choices in DETAILS.get(notice, ()):
        for words, added in choices.items():
            m = regex.compile(f"(?:{words})(?= )").match(line, at)
            if m:
                label, at = label + added, m.end()
                break
    return label


def license_marks(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """Number of words, places of the phrases and near matches of the notices; words count from 0."""
    return per_text(lambda: LicenseFinder(phrases, notices), FOUND, _ARROW_FOUND)(text)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and the struct ``found``. Other columns are not carried along."""
    return docs.select(F.col(key), license_marks(F.col(text)).alias("found"))
