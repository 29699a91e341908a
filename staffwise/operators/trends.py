"""Monthly series rebuilt from the personnel event feed.

An employee's validity intervals say what held at the end of each month, also
in months without an event. Each interval yields one row per month end that it
covers, so no employee's history is gathered in one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import ts_literal
from staffwise.functions.numbers import exact_mean
from staffwise.operators.events import HIRE, history_intervals
from staffwise.session import lookup_join


def month_end_states(events: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Department, salary and employment of every employee at the end of each month that ended by ``as_of``.

    ``events`` are first deliveries. ``mese`` is the month's first day; events
    that take effect before the next month begins count.
    """
    intervals = history_intervals(events)
    last = F.trunc(F.least(F.coalesce("valido_a", ts_literal(as_of)), ts_literal(as_of)).cast("date"), "month")
    first = F.add_months(F.trunc(F.col("valido_da").cast("date"), "month"), 1)
    ends = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return intervals.select("dipendente_id", "reparto", "stipendio", "in_forza", F.explode(ends).alias("_end")).select(
        F.add_months("_end", -1).alias("mese"), "dipendente_id", "reparto", "stipendio", "in_forza")


def salary_trend(events: DataFrame, exported: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per month and department: employed people, how many have a known salary, and its mean beside the
    ``stipendio_medio`` that ``exported`` holds for the department."""
    months = month_end_states(events, as_of).where("in_forza").groupBy("mese", "reparto").agg(
        F.count(F.lit(1)).alias("dipendenti"), F.count("stipendio").alias("con_stipendio"), exact_mean(F.col("stipendio")).alias("stipendio_medio"))
    means = exported.select("reparto", F.col("stipendio_medio").alias("stipendio_medio_export"))
    return lookup_join(months, means, ["reparto"], how="left", null_safe=True).select(
        "mese", "reparto", "dipendenti", "con_stipendio", "stipendio_medio", "stipendio_medio_export")


def cohort_retention(events: DataFrame, al: _dt.datetime) -> DataFrame:
    """Per month of first hire and number of months since: people hired, people employed then, and their share.

    Every interval in force adds one person to its cohort at the first month end it
    covers and takes one away after the last. These changes are added up per cohort
    and month before they are summed over the months, so no employee has a row per month.
    """
    hired = events.where(F.col("tipo") == HIRE).groupBy("dipendente_id").agg(F.min("valido_dal").alias("_t"))
    hired = hired.select("dipendente_id", F.trunc(F.col("_t").cast("date"), "month").alias("coorte"))
    last_month = F.add_months(F.trunc(ts_literal(al).cast("date"), "month"), -1)

    present = history_intervals(events).where("in_forza").join(hired, "dipendente_id")
    first = F.greatest(F.trunc(F.col("valido_da").cast("date"), "month"), "coorte")
    last = F.add_months(F.trunc(F.least(F.coalesce("valido_a", ts_literal(al)), ts_literal(al)).cast("date"), "month"), -1)
    present = present.select("coorte", first.alias("_first"), last.alias("_last")).where("_first <= _last")
    changes = F.array(F.struct(F.col("_first").alias("mese"), F.lit(1).alias("variazione")), F.struct(F.add_months("_last", 1).alias("mese"), F.lit(-1).alias("variazione")))
    changes = present.select("coorte", F.inline(changes))

    cohorts = hired.groupBy("coorte").agg(F.count(F.lit(1)).alias("assunti")).where(F.col("coorte") <= last_month)
    months = cohorts.select("coorte", F.explode(F.sequence("coorte", last_month, F.expr("INTERVAL 1 MONTH"))).alias("mese"), F.lit(0).alias("variazione"), "assunti")
    monthly = changes.unionByName(months, allowMissingColumns=True).groupBy("coorte", "mese").agg(F.sum("variazione").alias("variazione"), F.max("assunti").alias("assunti"))
    # One row per cohort and month; the month after the last has no row of its own.
    upto = Window.partitionBy("coorte").orderBy("mese")
    monthly = monthly.withColumn("in_forza", F.sum("variazione").over(upto)).where("assunti IS NOT NULL")
    return monthly.select("coorte", F.months_between("mese", "coorte").cast("bigint").alias("mesi"), "assunti", "in_forza", (F.col("in_forza") / F.col("assunti")).alias("quota"))
