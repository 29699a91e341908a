"""Percentiles of newly set salaries for any period, from stored monthly summaries.

A month's salaries of a department are kept as a quantile sketch of bounded size.
Sketches can be merged, so a quarter, a year or all time is answered from the
monthly ones without reading the events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.operators.events import HIRE, SALARY_CHANGE
from staffwise.operators.validation import valid_salary

# With this size a percentile's rank is off by less than 0.3 % of the values, at 99 % confidence.
SKETCH_SIZE = 1600
PERCENTILES = (10, 25, 50, 75, 90)


def monthly_salary_sketches(firsts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per month and department, how many salaries were newly set (``numero``) and a sketch of them.

    The department is that of ``history_intervals`` right after the event.
    """
    salary = valid_salary(F.col("stipendio"))
    values = firsts.where(F.col("tipo").isin(HIRE, SALARY_CHANGE)).select("evento_id", salary.alias("valore"), F.trunc(F.col("valido_dal").cast("date"), "month").alias("mese"))
    values = values.where("valore IS NOT NULL").join(intervals.select("evento_id", "reparto"), "evento_id")
    return values.groupBy("mese", "reparto").agg(F.count(F.lit(1)).alias("numero"), F.kll_sketch_agg_double("valore", SKETCH_SIZE).alias("valori"))


def salary_percentiles(sketches: DataFrame) -> DataFrame:
    """Percentiles per month, quarter, year and all time, for every department and for all together (``azienda``)."""

    def period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("periodo"), start.cast("date").alias("inizio"))

    periods = F.array(period("mese", F.col("mese")), period("trimestre", F.trunc("mese", "quarter")), period("anno", F.trunc("mese", "year")), period("totale", F.lit(None)))
    places = F.array(F.struct("reparto", F.lit(False).alias("azienda")), F.struct(F.lit(None).cast("string").alias("reparto"), F.lit(True).alias("azienda")))
    parts = sketches.select(F.inline(periods), "reparto", "numero", "valori").select("periodo", "inizio", F.inline(places), "numero", "valori")
    merged = parts.groupBy("periodo", "inizio", "reparto", "azienda").agg(F.sum("numero").alias("numero"), F.kll_merge_agg_double("valori", SKETCH_SIZE).alias("valori"))
    return merged.select("periodo", "inizio", "reparto", "azienda", "numero", *[F.kll_sketch_get_quantile_double("valori", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES])
