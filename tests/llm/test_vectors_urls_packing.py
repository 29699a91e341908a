"""Exact top-k, URL verdicts and packing against brute force and round trips."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffwise.llm.packing import load_encoding, pack_documents, plan_sequences, token_ids
from staffwise.llm.topk import top_k
from staffwise.llm.url_filter import build_cascade, in_cascade, judge_urls

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 6)).astype(np.float32)]
    vectors[50:90] = [vectors[50]] * 40
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (1000, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (1001, [math.nan] * 6, 0), (1002, [math.inf] * 6, 0), (1003, [], 0), (1100, [0.0] * 6, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>, score INT")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in enumerate(vectors)} | {1100: [0] * 6}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)}
    for block in (8192, 64):
        assert {tuple(r) for r in top_k(df, df.where("vec_id % 50 = 0"), block_rows=block).collect()} == expected
    assert top_k(df.limit(0), df).count() == 0


def test_large_components_and_repeated_ids(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(size=4) * 10.0 ** choice] for i, choice in enumerate(rng.choice([0, 6, 12], 80))}
    df = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:20]], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 80, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, n, i, max(-2**63, min(2**63 - 1, -s))) for n, (s, i) in enumerate(scores[:10], 1)}
    # Scores beyond 64 bits are equal in the result, so only the ids of those within are compared.
    got = {tuple(r) for r in top_k(df, df.where("vec_id % 10 = 0")).collect()}
    assert {r for r in got if abs(r[3]) < 2**63 - 1} == {r for r in expected if abs(r[3]) < 2**63 - 1} and len(got) == 80


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(6000).select(F.concat(F.lit("h"), "id").alias("host"), (F.col("id") % 7 == 0).alias("listed"))
    levels = build_cascade(universe)
    assert len(levels) > 1
    assert universe.where(in_cascade(levels, F.col("host")) != F.col("listed")).count() == 0


def test_url_verdicts(spark):
    urls = {1: "https://A.Example.org/es/1?x", 2: "http://example.org/en/12", 3: "http://example.org/en/2", 4: "x://shop.com/de/#a", 5: "http://notorg/en", 6: None,
            7: "no scheme", 8: "http://cheap-pills.net/a", 9: "http://a.org", 10: "http://b.net?u=://c.org/"}
    df = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id BIGINT, url STRING, host STRING")
    judged = judge_urls(df)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"), 4: ("shop.com", "/de/", "com/de/", "block"), 5: ("notorg", "/en", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("cheap-pills.net", "/a", None, "block"), 9: ("a.org", "", None, "allow"),
        10: ("b.net", "", None, "allow")}
    assert "Python" not in judged._jdf.queryExecution().executedPlan().toString()
    assert judge_urls(df.limit(0)).count() == 0


def check_sequences(places):
    """Pieces lie one behind the other from 0 and fit."""
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_plan_is_gapless_and_tight():
    histogram = Counter(np.minimum(2048, np.random.default_rng(1).lognormal(6, 1.2, 20_000).astype(int) + 1).tolist())
    places, placed = defaultdict(list), Counter()
    for p in plan_sequences(histogram):
        for r in range(p.last - p.first):
            places[p.sequence + r // p.each].append((p.offset + r % p.each * p.length, p.length))
        placed[p.length] += p.last - p.first
    check_sequences(places)
    assert placed == histogram
    assert len(places) <= 1.01 * sum(k * n for k, n in histogram.items()) / 2048 + 1


def test_packed_ids_are_those_of_the_tokenizer(spark):
    texts = {1: "Hello world, ça va?", 2: None, 3: "", 4: "many words here " * 2500, 5: "a<|endoftext|>b", 6: "Hello world, ça va?"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id BIGINT, text STRING, length INT")
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    places, total = defaultdict(list), Counter()
    for r in pack_documents(docs, RANKS).collect():
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.ids == ids[r.start:r.start + r.length].tolist()
        assert r.piece == 0 or r.length == 2048
        total[r.doc_id] += r.length
        assert len(ids) >= total[r.doc_id]
        places[r.sequence_id].append((r.offset, r.length))
    check_sequences(places)
    assert total[4] == len(tokenizer.encode(texts[4]).ids) + 1 and total[2] == total[3] == 1
    assert pack_documents(docs.limit(0), RANKS).count() == 0


def test_long_white_space_gives_the_ids_of_the_tokenizer():
    encoding, plain = load_encoding(RANKS), Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    for text in ("a" + " " * 2_000_000 + "b  c", " " * 6000, "x" + " \n" * 5000 + "!", " " * 7000 + "\n" + "\t" * 6000 + "\u00e9 <|endoftext|>", "a\x1c" + " " * 6000 + "\x1cb"):
        assert token_ids(encoding, text).tolist() == plain.encode(text, add_special_tokens=False).ids
