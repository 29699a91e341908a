"""Streaming jobs over the personnel event feed.

Current state. Each batch's events become stamped partial states, one per
employee, which are merged into the table of all employees, each field from its
latest-stamped event. So late, early and redelivered events land in the right
place.

Monthly hires. The table holds each hire event once, by its first delivery, marked
as on time or late by ``ricevuto_il - valido_dal``; late ones are also kept in a
table of their own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators.events import EVENT_COLUMNS, HIRE, combine_states, current_state, finish_state, first_deliveries
from staffwise.streaming.tables import current, read_landing, replace, run_batches, upsert

EVENT_SCHEMA = (
    "evento_id BIGINT, dipendente_id BIGINT, tipo STRING, valido_dal TIMESTAMP_NTZ, ricevuto_il TIMESTAMP_NTZ, "
    "reparto STRING, stipendio DOUBLE, nome STRING, cognome STRING, eta STRING"
)


def start_apply_events(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None):
    """Start the stream that merges employee states into ``table``, which ``current_employees`` reads."""

    def update(batch: DataFrame, batch_id: int) -> None:
        upsert(current_state(first_deliveries(batch)), table, batch_id, combine_states)

    return run_batches(read_landing(spark, landing, EVENT_SCHEMA, files_per_batch), update, checkpoint)


def current_employees(spark: SparkSession, table: str) -> DataFrame:
    """One row per employee after the last finished batch."""
    return finish_state(current(spark, table))


def _earliest(events: DataFrame) -> DataFrame:
    return first_deliveries(events).select(*EVENT_COLUMNS)


def _with_delay(hires: DataFrame, max_delay: _dt.timedelta) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col("valido_dal"), F.col("ricevuto_il"))
    return hires.withColumn("in_ritardo", delay > F.lit(int(max_delay.total_seconds() * 1_000_000)))


def start_monthly_hires(spark: SparkSession, landing: str, table: str, checkpoint: str, max_delay: _dt.timedelta = _dt.timedelta(days=7),
                        files_per_batch: int | None = None):
    """Start the stream of hire events, kept in ``table``; those later than ``max_delay`` also go to ``<table>_in_ritardo``."""

    def update(batch: DataFrame, batch_id: int) -> None:
        hires = upsert(_earliest(batch), table, batch_id, _earliest)
        replace(_with_delay(hires, max_delay).where("in_ritardo").drop("in_ritardo"), f"{table}_in_ritardo")

    events = read_landing(spark, landing, EVENT_SCHEMA, files_per_batch).where(F.col("tipo") == HIRE)
    return run_batches(events, update, checkpoint)


def monthly_hires(spark: SparkSession, table: str, max_delay: _dt.timedelta = _dt.timedelta(days=7)) -> DataFrame:
    """On-time and late hires per month and department after the last finished batch."""
    month = F.trunc(F.col("valido_dal").cast("date"), "month").alias("mese")
    return _with_delay(current(spark, table), max_delay).groupBy(month, "reparto").agg(
        F.count_if(~F.col("in_ritardo")).alias("assunzioni"), F.count_if(F.col("in_ritardo")).alias("in_ritardo"))
