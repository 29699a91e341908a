"""Keeping the clean employee table and department headcounts current as raw rows arrive.

The rows of every batch are merged into a table of all groups of copies so far, in
one exchange. So a copy that arrives before its original is corrected as soon
as the original shows up. Fill values and department means depend on all rows;
the clean table and the cleaning counters are therefore derived from the groups
anew and replaced after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators.dedup import COPY_KEY
from staffwise.operators.summaries import department_headcount
from staffwise.operators.validation import check_rows
from staffwise.plans.cleaning import Cleaning, groups_of_one, merge_copy_groups
from staffwise.rules import CLEAN_COLUMNS, Rules
from staffwise.streaming.tables import current, read_landing, replace, run_batches, upsert

RAW_SCHEMA = (
    "id BIGINT, nome STRING, cognome STRING, eta STRING, stipendio DOUBLE, "
    "data_assunzione STRING, reparto STRING, riga BIGINT"
)


def start_clean_employees(spark: SparkSession, landing: str, table: str, checkpoint: str, rules: Rules | None = None, files_per_batch: int | None = None):
    """Start the stream that keeps ``table`` equal to the clean table of all rows that have arrived.

    ``<table>_pulizia`` holds the cleaning counters, ``<table>_gruppi`` the groups of copies.
    """
    rules = rules or Rules()

    def update(batch: DataFrame, batch_id: int) -> None:
        groups = upsert(groups_of_one(check_rows(batch, rules)), f"{table}_gruppi", batch_id, merge_copy_groups)
        run = Cleaning.from_groups(groups, rules)
        replace(run.clean.select(*CLEAN_COLUMNS, "riga"), table)
        replace(run.audit(), f"{table}_pulizia")

    return run_batches(read_landing(spark, landing, RAW_SCHEMA, files_per_batch), update, checkpoint)


def start_department_headcount(spark: SparkSession, landing: str, table: str, checkpoint: str, rules: Rules | None = None, files_per_batch: int | None = None):
    """Start the stream of distinct clean records, kept in ``table``, that ``current_headcount`` counts."""
    rules = rules or Rules()

    def update(batch: DataFrame, batch_id: int) -> None:
        upsert(check_rows(batch, rules).where(F.col("motivo").isNull()).select(*COPY_KEY), table, batch_id, DataFrame.distinct)

    return run_batches(read_landing(spark, landing, RAW_SCHEMA, files_per_batch), update, checkpoint)


def current_headcount(spark: SparkSession, table: str) -> DataFrame:
    """Distinct clean records per department after the last finished batch, largest first."""
    return department_headcount(current(spark, table))
