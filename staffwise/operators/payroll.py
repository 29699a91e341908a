"""What employees cost month by month, from their history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import MICROS_PER_DAY, to_micros, ts_literal
from staffwise.functions.numbers import exact_sum
from staffwise.session import materialize

DAYS_PER_YEAR = 365.25


def payroll_by_month(intervals: DataFrame, al: _dt.datetime) -> DataFrame:
    """Cost, days and employees per month and department, from ``history_intervals`` that start by ``al``.

    An interval gives one part to each month it touches. Its first and last month
    may hold more intervals of the same employee, so employees are told apart
    there; a month that lies wholly within an interval belongs to it alone and is
    only counted. So the rows that cross the network do not grow with the
    length of the intervals.
    """
    end = F.coalesce("valido_a", ts_literal(al))
    worked = intervals.where("in_forza").withColumn("fine", end).where("valido_da < fine")
    first = F.trunc(F.col("valido_da").cast("date"), "month")
    last = F.trunc((F.col("fine") - F.expr("INTERVAL '0.000001' SECOND")).cast("date"), "month")
    worked = materialize(worked.select("dipendente_id", "reparto", "stipendio", "valido_da", "fine", first.alias("primo"), last.alias("ultimo")))

    ends = worked.withColumn("mese", F.explode(F.array_distinct(F.array("primo", "ultimo"))))
    start, stop = _month_bounds()
    ends = ends.select("mese", "reparto", "dipendente_id", "stipendio",
                       (to_micros(F.least("fine", stop)) - to_micros(F.greatest("valido_da", start))).alias("micros"), F.lit(0).alias("presenti"))
    between = worked.where(F.add_months("primo", 1) < F.col("ultimo"))
    between = between.withColumn("mese", F.explode(F.expr("sequence(add_months(primo, 1), add_months(ultimo, -1), INTERVAL 1 MONTH)")))
    between = between.select("mese", "reparto", "dipendente_id", "stipendio", (to_micros(stop) - to_micros(start)).alias("micros"), F.lit(1).alias("presenti"))

    days = F.col("micros") / F.lit(float(MICROS_PER_DAY))
    unpaid = F.when(F.col("stipendio").isNull(), F.col("micros")).otherwise(0)
    amounts = ends.unionByName(between).groupBy("mese", "reparto").agg(
        exact_sum(F.col("stipendio") * days / F.lit(DAYS_PER_YEAR)).alias("costo"), F.sum("micros").alias("tempo"),
        F.sum(unpaid).alias("senza"), F.sum("presenti").alias("dipendenti"))
    people = ends.select("mese", "reparto", "dipendente_id").distinct().groupBy("mese", "reparto").agg(F.count(F.lit(1)).alias("dipendenti"))
    both = amounts.unionByName(people, allowMissingColumns=True).groupBy("mese", "reparto")
    return both.agg(F.max("costo").alias("costo"), (F.max("tempo") / F.lit(float(MICROS_PER_DAY))).alias("giorni"),
                    (F.max("senza") / F.lit(float(MICROS_PER_DAY))).alias("giorni_senza_stipendio"), F.sum("dipendenti").alias("dipendenti"))


def _month_bounds() -> tuple[Column, Column]:
    return F.col("mese").cast("timestamp_ntz"), F.add_months("mese", 1).cast("timestamp_ntz")
