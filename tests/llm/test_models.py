"""Toxicity scores and main-text extraction on held-out made-up examples."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest

from staffwise.llm.boosting import boost
from staffwise.llm.html_text import PageMaker, extract_pages, labelled, main_texts, read_page
from staffwise.llm.toxicity import SYMBOLS, Reader, fit_toxicity, letter_model, restore

MILD = "the weather was fine and we walked along the river with friends before dinner at home".split()


def sentences(seed, count, insults=()):
    choose = random.Random(seed)
    return [" ".join(choose.choices(MILD, k=12) + ([choose.choice(insults)] if insults else [])) for _ in range(count)]


def test_disguised_insults_are_scored_like_plain_ones(spark):
    # Made-up labelled texts: those with an insult are toxic.
    insults = ["idiot", "moron"]
    rows = [(i, t, 1) for i, t in enumerate(sentences(1, 60, insults))] + [(100 + i, t, 0) for i, t in enumerate(sentences(2, 150))]
    train = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, label INT")
    model = fit_toxicity(train.drop("label"), train.select("doc_id", train["label"].alias("toxic")))
    texts = ["we met an idiot", "we met an 1d10t", "we met an i d i o t today", "we met a m-o-r-o-n", "we met an idiooooot", "we met friends", "", None, "fine " * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    scores = [r.s for r in docs.select("doc_id", model.score(docs["text"]).alias("s")).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True] * 5 + [False] * 4
    untrained = fit_toxicity(docs, train.select("doc_id", train["label"].alias("toxic")).limit(0))
    assert all(r.s < 0.5 for r in docs.select(untrained.score(docs["text"]).alias("s")).collect())


def test_long_words_are_read_in_linear_time():
    # Texts without spaces are normal in some languages; reading far ahead from every letter would take hours.
    reader = Reader(np.zeros((SYMBOLS,) * 3))
    for text in ("語文" * 200_000, "ab" * 200_000, "a-1" * 20_000):
        reader(text.encode())


def test_restoring_words(spark):
    docs = spark.createDataFrame([("the idiot lost the trash " * 50,)], "text STRING")
    model = letter_model(docs).tolist()
    assert [restore(w, model) for w in ("1d10t", "tra5h", "i.d.i.o.t", "lossst", "plain")] == ["idiot", "trash", "idiot", "lost", "plain"]


@pytest.fixture(scope="module")
def extractor():
    maker = PageMaker(sentences(3, 50))
    rows, y = zip(*(labelled(maker.page()) for _ in range(800)))
    return boost(np.concatenate(rows), np.concatenate(y))


def test_held_out_pages(extractor):
    maker, wrong = PageMaker(sentences(4, 50), seed=99), 0
    for _ in range(200):
        page = maker.page()
        wanted = " ".join(html.unescape(re.sub("<[^>]*>", " ", " ".join(re.findall("\x01(.*?)\x02", page, re.S)))).split())
        wrong += main_texts([re.sub("[\x01\x02]", "", page)], extractor) != [wanted]
    assert wrong <= 10


@pytest.mark.parametrize("part", ["<a ", '<a "', "<!", "<", "<div></section>", "<b><p>"])
def test_broken_markup_is_read_in_linear_time(extractor, part):
    text = "We walked along the river. It was a fine day, and dinner was at home."
    assert main_texts([f"<article><p>{text}</p></article>" + part * 20_000], extractor)[0].startswith(text)


def test_odd_pages(spark, extractor):
    text = "We walked along the river. It was a fine day, and dinner was at home."
    pages = [(1, f"<body><nav><a href=x>Home</a></nav><article><p>{text}&nbsp;A &amp; B<p>{text}</article><script>x='<p>'</script>", "x"),
             (2, None, "x"), (3, "", "x"), (4, "<<<>>> <a <b", "x"), (5, "<div>" * 3000 + text, "x")]
    df = spark.createDataFrame(pages, "page_id BIGINT, html STRING, text STRING")
    got = {r.page_id: r.text for r in extract_pages(df, model=extractor).collect()}
    assert got[1] == f"{text} A & B {text}" and got[2] == got[3] == ""
    assert extract_pages(df.limit(0)).count() == 0


def test_a_head_ends_without_an_end_tag():
    head = "<html><head><title>Unseen</title><meta charset=utf-8><style>p {}</style>"
    for behind in ("<body><p>All of the text.</p></body>", "<p>All of the text.</p>", "All of <b>the</b> text.", "</head><body>All of the text.", "<br>All of the text."):
        assert "".join(text for _, text in read_page(head + behind + "</html>").pieces).split() == ["All", "of", "the", "text."]
