"""Words of many texts at once, as arrays: where they lie and a 64-bit hash of each.

A word is a run of letters, digits and non-ASCII characters; A-Z count as a-z.
The hash of a word is a difference of prefix sums over the bytes, so its cost
depends on the number of bytes only, not on how many different words there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_WORD = _UPPER | _DIGIT | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
# Words of another kind: all that white space parts.
UNBROKEN = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
_FOLDED = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
# Texts are read together until they have so many bytes.
GROUP_BYTES = 1 << 17


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64; ``count`` is a power of two."""
    return _kept_powers(count) if count <= 4 * GROUP_BYTES else _new_powers(count)


def _new_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.ones(1, np.uint64)
        while len(powers) < count:
            step = np.uint64(pow(base, len(powers), 1 << 64))
            powers = np.concatenate([powers, powers * step])
        out.append(powers)
    return out[0], out[1]


_kept_powers = lru_cache(_new_powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all their bits."""
    values = (values ^ values >> np.uint64(32)) * MIX
    return values ^ values >> np.uint64(29)


@dataclass(frozen=True)
class Words:
    """Words of a group of texts in order. ``text`` numbers the text a word is in; ``first[t]`` is the
    first word of text t, with the number of all words at the end."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray

    def of(self, places: np.ndarray) -> np.ndarray:
        """The word that holds each byte position, which must lie in a word."""
        return np.searchsorted(self.starts, places, "right") - 1

    def with_digit(self) -> np.ndarray:
        marked = np.zeros(len(self.starts), bool)
        marked[self.of(np.flatnonzero(_DIGIT[self.bytes]))] = True
        return marked

    def capitalised(self) -> np.ndarray:
        """Words with one capital, at their start."""
        upper = np.bincount(self.of(np.flatnonzero(_UPPER[self.bytes])), minlength=len(self.starts))
        return (upper == 1) & _UPPER[self.bytes[self.starts]]

    @property
    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def runs(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words within one text."""
        count = max(0, len(self.starts) - length + 1)
        return np.flatnonzero(self.text[:count] == self.text[length - 1:length - 1 + count])


def read_words(texts: list[bytes], kind: np.ndarray = _WORD) -> Words:
    """The words of ``texts``; ``kind`` tells which bytes may stand in a word, a line break never."""
    data = b"\n".join(texts) + b"\n"
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    raw = np.frombuffer(data, np.uint8)
    inside = kind[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << (len(raw) - 1).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_FOLDED[raw] * powers[:len(raw)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    first = np.searchsorted(starts, text_starts)
    return Words(data, starts, ends, hashes, np.repeat(np.arange(len(texts)), np.diff(first)), first, text_starts)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word hashes."""
    count = max(0, len(hashes) - length + 1)
    powers, inverse = _powers(1 << max(1, len(hashes) - 1).bit_length())
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=sums[1:])
    return mixed((sums[length:length + count] - sums[:count]) * inverse[:count])


def grouped(keys: list, texts) -> tuple[list, list[bytes]]:
    """Consecutive keys and texts in groups of bounded size; a longer text is a group of its own."""
    held_keys, held, size = [], [], 0
    for key, text in zip(keys, texts):
        held_keys.append(key)
        held.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield held_keys, held
            held_keys, held, size = [], [], 0
    if held:
        yield held_keys, held
