"""Alignment of two tokenizers against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from staffwise.llm.alignment import align, align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def ranges(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def plain(text, first, second):
    """Ids, links and groups of a text from the tokenizers' own tokens."""
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    letters = {i: c for c, i in {chr(n): n for n in [*range(33, 127), *range(161, 173), *range(174, 256)]}.items()}
    others = [n for n in range(256) if n not in letters]
    back = {c: i for i, c in letters.items()} | {chr(256 + k): n for k, n in enumerate(others)}
    raw_a = [bytes(back[c] for c in first.id_to_token(i)) for i in a]
    raw_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return [], [], [], ""
    ra, rb = ranges([len(p) for p in raw_a]), ranges([len(p) for p in raw_b])
    links = [(a[i], b[j]) for i, (s, e) in enumerate(ra) for j, (u, v) in enumerate(rb) if s < v and u < e]
    groups, start = [], 0
    for cut in sorted({e for _, e in ra} & {e for _, e in rb}):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, r) if start <= s and e <= cut) for ids, r in ((a, ra), (b, rb))))
        start = cut
    return a, b, links, ";".join(groups)


def test_alignment_equals_a_plain_comparison(spark):
    texts = ["The quick brown fox, isn't it?", "Perché no? L'università è lì: 12.345,67 €", "a", "", None, "  two  spaces\n\n\ttabs ", "日本語 emoji 🎉🎉 done",
             "<|endoftext|> <s> <0x41> </s>", "literal ▁ sign", "The quick brown fox, isn't it?", "Antidisestablishmentarianism " * 40, "\x00\x01 odd\r\n", " " * 300 + "x"]
    docs = spark.createDataFrame([(i if i != 2 else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, pairs STRING, n INT")
    first, second = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json")), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    found = [plain(t or "", first, second) for t in texts]
    counts = Counter(p for _, _, links, _ in found for p in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = {(i if i != 2 else None): (len(a), len(b), groups.count(";") + bool(groups), len(links), sum(counts[p] == most[p[0]] for p in links),
                                          sum(counts[p] for p in links), groups and hashlib.sha256(groups.encode()).hexdigest())
                for i, (a, b, links, groups) in enumerate(found)}
    for common in (5, 100_000):
        got = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, RANKS, MODEL, common=common).collect()}
        assert got == expected
    assert align_tokenizers(docs.limit(0), RANKS, MODEL).count() == 0


def test_ends_are_aligned_at_any_shift():
    choose = random.Random(4)
    for _ in range(200):
        total = choose.randint(1, 60)
        a, b = ([*sorted(choose.sample(range(1, total), choose.randint(0, total - 1))), total] for _ in "ab")
        found = align(np.array(a), np.array(b))
        sides = [list(zip([0, *e], e)) for e in (a, b)]
        assert sorted(zip(found.a.tolist(), found.b.tolist())) == [(i, j) for i, (s, e) in enumerate(sides[0]) for j, (u, v) in enumerate(sides[1]) if s < v and u < e]
        assert [e in b for e in a] == found.closes_a.tolist() and [e in a for e in b] == found.closes_b.tolist()
