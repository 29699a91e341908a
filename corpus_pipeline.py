"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame. All but the last return the columns of
``documents``: toxic documents go, one document of each group of near-copies
stays, documents that hold benchmark questions go, credentials are masked, and
what is left is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.decontamination import drop_contaminated
from staffwise.llm.packing import pack_documents
from staffwise.llm.queries import tokenizer_file, toxicity_model
from staffwise.llm.secrets import mask_secrets
from staffwise.llm.simhash import drop_near_duplicates
from staffwise.session import materialize
from staffwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = toxicity_model(spark, folder, docs)
    return docs.where(model.score(docs["text"]) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs, words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
