"""The whole pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from staffwise.llm.packing import END_ID, load_encoding
from staffwise.llm.queries import tokenizer_file
from staffwise.sources.tables import table_path


def test_each_stage_takes_effect(spark, tmp_path):
    choose = random.Random(5)

    def text(count=60):
        return " ".join("".join(choose.choice("abcdefghij") for _ in range(6)) for _ in range(count))

    question, copied = text(30), text()
    # Made-up documents: plain ones, insults, copies, a benchmark question, a secret, and odd rows.
    texts = [text() for _ in range(60)] + [f"{text()} moron {text(5)}" for _ in range(30)] + [copied] * 3 + [f"{text(20)} {question}"]
    texts += [f"{text()} token=abcdef123456", None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    folder = str(tmp_path)
    docs.write.parquet(table_path(folder, "documents"))
    spark.createDataFrame([(i, 1, int(60 <= i < 90)) for i in range(90)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(table_path(folder, "labels"))
    spark.createDataFrame([(1, question)], "item_id BIGINT, text STRING").write.parquet(table_path(folder, "benchmark"))

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {*range(60), 90, 94, 95}
    assert rows[94].text.endswith(" [secret]") and rows[94].n_chars == len(rows[94].text)
    assert rows[95].text is None
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(rows)
    encoding = load_encoding(tokenizer_file())
    for doc_id, row in rows.items():
        ids = [i for r in sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece) for i in r.ids]
        assert ids[-1] == END_ID and encoding.decode(ids[:-1]) == (row.text or "")
