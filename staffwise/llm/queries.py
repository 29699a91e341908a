"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.alignment import align_tokenizers
from staffwise.llm.columns import hex16
from staffwise.llm.decontamination import find_contamination
from staffwise.llm.html_text import extracted, fit_extractor
from staffwise.llm.licenses import find_licenses
from staffwise.llm.manifest import manifest, row_digest
from staffwise.llm.packing import pack_documents
from staffwise.llm.repeats import repeated_passages
from staffwise.llm.secrets import BASE_RULES, find_secrets
from staffwise.llm.set_join import jaccard_components
from staffwise.llm.simhash import near_duplicates
from staffwise.llm.topk import top_k
from staffwise.llm.toxicity import ToxicityModel, fit_toxicity
from staffwise.llm.url_filter import judge_urls
from staffwise.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(folder: str | None = None, name: str = RANKS_FILE) -> str:
    """A vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many credentials of each basic kind its text holds, and where."""
    found = find_secrets(_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    kinds = [r.kind for r in BASE_RULES]
    return found.select("doc_id", *[count(k) for k in kinds],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, each by its length and a checksum, with their place in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file(), with_ids=False)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the license phrases and notices that its text holds."""
    found = find_licenses(_table(spark, folder, "documents")).select("doc_id", "found.*")
    words = F.col("phrases.word")
    base = F.col("phrases.label")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    near = F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
                        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                        listed(base).alias("base_labels"), listed(F.concat(base, "notices.label")).alias("labels"),
                        F.when(F.size("phrases") > 0, 1.0).otherwise(near).alias("score"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest document it is linked to."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", hex16(F.col("fingerprint")).alias("fingerprint"), "component_id")


def _held_out(key: Column) -> Column:
    """A fifth of the documents, by the CRC-32 of their id's digits, from which nothing is learned."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityModel:
    """A model of ``docs`` with the labels of the folder, without those held out."""
    return fit_toxicity(docs, _table(spark, folder, "labels").where(~_held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that its text is toxic."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(spark, folder, docs)
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and how much of it they cover."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether its URL is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, with one place where each recurs."""
    return repeated_passages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the main text of its HTML."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", extracted(F.col("html"), fit_extractor(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its digest, its proof up to the root of all sources, and whether it still verifies
    after documents with an even CRC-32 of their id have lost their line breaks."""
    docs = _table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    claimed = leaf(F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text")))
    found = manifest(docs, F.col("doc_id"), F.col("source"), leaf(F.col("text")), claimed)
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of a byte-pair and a SentencePiece vocabulary cover the same text."""
    return align_tokenizers(_table(spark, folder, "documents"), tokenizer_file(), tokenizer_file(name=PIECES_FILE))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the smallest document it is linked to by a Jaccard similarity of 0.9 over shingles of three words."""
    return jaccard_components(_table(spark, folder, "documents"), words=3, percent=90)
