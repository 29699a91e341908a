"""Comparing records that should agree: rows that share an id, and the export with the event feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.operators.dedup import COPY_KEY
from staffwise.operators.profiling import add_spelling_form
from staffwise.operators.ranking import global_rank
from staffwise.operators.validation import check_rows
from staffwise.rules import RAW_COLUMNS, Rules
from staffwise.session import materialize


def _same(a: DataFrame, b: DataFrame, columns: tuple[str, ...]) -> Column:
    """Equality on all columns, null equal to null; ``b`` has them with a leading underscore."""
    terms = [a[c].eqNullSafe(b[f"_{c}"]) for c in columns]
    return F.expr("true") if not terms else terms[0] if len(terms) == 1 else terms[0] & _same(a, b, columns[1:])


def reused_ids(raw: DataFrame, rules: Rules) -> DataFrame:
    """All rows of ids that name at least two different records, as stored.

    Rows hold the same record when cleaning would treat them as copies.
    ``numero_record`` numbers an id's records by first appearance,
    ``record_distinti`` counts them and ``persone`` counts the different names.
    Rows are reduced to distinct records before they are counted, and records are
    numbered over the whole table, so an id with very many of them spans many tasks.
    """
    stored = F.struct(*[c for c in RAW_COLUMNS if c != "id"])
    rows = check_rows(raw.withColumn("_stored", stored), rules).where(F.col("id").isNotNull())
    # Negative zero and zero are one salary when records are compared.
    rows = materialize(rows.withColumn("stipendio", F.col("stipendio") + F.lit(0.0)).select("riga", "id", *COPY_KEY, "_stored"))
    records = materialize(rows.groupBy("id", *COPY_KEY).agg(F.min("riga").alias("_first")))
    reused = records.groupBy("id").agg(F.count(F.lit(1)).alias("record_distinti")).where("record_distinti > 1")
    records = add_spelling_form(add_spelling_form(records.join(reused, "id"), "nome", "_n"), "cognome", "_c")
    ranked = materialize(global_rank(records, ["id", "_first"], "_rank"))
    people = ranked.select("id", F.coalesce("_n", F.lit("")), F.coalesce("_c", F.lit(""))).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("persone"))
    starts = ranked.groupBy("id").agg(F.min("_rank").alias("_start"))
    numbered = ranked.join(starts.join(people, "id"), "id").select(
        *[F.col(c).alias(f"_{c}") for c in ("id", *COPY_KEY)], (F.col("_rank") - F.col("_start") + 1).alias("numero_record"), "record_distinti", "persone")
    found = rows.join(numbered, (rows["id"] == numbered["_id"]) & _same(rows, numbered, COPY_KEY))
    return found.select("riga", "id", "_stored.*", "numero_record", "record_distinti", "persone")


def reconcile(exported: DataFrame, state: DataFrame) -> DataFrame:
    """Rows of ``exported`` whose id the event state knows, with both departments and salaries compared.

    Departments are compared regardless of case, white space and Unicode form;
    a comparison with a missing value is null.
    """
    counts = exported.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("righe_id"))
    events = state.select(F.col("dipendente_id").alias("id"), F.col("reparto").alias("reparto_eventi"), F.col("stipendio").alias("stipendio_eventi"))
    rows = exported.select("riga", "id", F.col("reparto").alias("reparto_export"), F.col("stipendio").alias("stipendio_export"))
    both = rows.join(events.join(counts, "id"), "id")
    both = materialize(add_spelling_form(add_spelling_form(both, "reparto_export", "_export"), "reparto_eventi", "_eventi"))
    return both.select(
        "riga", "id", "righe_id", "reparto_export", "reparto_eventi", (F.col("_export") == F.col("_eventi")).alias("reparto_uguale"),
        "stipendio_export", "stipendio_eventi", (F.col("stipendio_export") == F.col("stipendio_eventi")).alias("stipendio_uguale"))


def mismatches(reconciled: DataFrame) -> DataFrame:
    """The reconciled rows where department or salary differ."""
    return reconciled.where("NOT reparto_uguale OR NOT stipendio_uguale")
