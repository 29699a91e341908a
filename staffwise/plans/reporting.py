"""Reporting over the clean table: the summary bundle in long form, and the full run.

Long form ``(section, chiave, metrica, valore)`` lets tables of different
shapes travel as one result: each summary is unpivoted and the pieces are
unioned. All pieces are small aggregates, so the union is cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import distributions as dist
from staffwise.operators import summaries as summ
from staffwise.plans.cleaning import AUDIT_COLUMNS
from staffwise.plans.etl import ORDER, EtlResult, run_etl
from staffwise.rules import Rules
from staffwise.session import materialize
from staffwise.sources.catalog import write_table

LONG_SCHEMA = "section STRING, chiave STRING, metrica STRING, valore DOUBLE"


def long_form(df: DataFrame, section: str, key: str | None, measures: list[str]) -> DataFrame:
    """Unpivot ``measures`` of ``df`` into (section, chiave, metrica, valore) rows."""
    typed = df.select(
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("chiave"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    )
    return typed.unpivot(["chiave"], measures, "metrica", "valore").select(
        F.lit(section).alias("section"), "chiave", "metrica", "valore"
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_bundle(clean: DataFrame, audit: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Headcount, cleaning counters and the five summary tables, in long form."""
    rules = rules or Rules()
    measures = ["numero_dipendenti", "stipendio_medio", "stipendio_min", "stipendio_max"]
    parts = [
        long_form(summ.total_headcount(clean), "totale", None, ["numero_dipendenti"]),
        long_form(audit, "pulizia", None, list(AUDIT_COLUMNS)),
        long_form(summ.report_by_department(clean), "reparto_stats", "reparto",
                  measures + ["eta_media", "media_anni_servizio", "totale_bonus"]),
        long_form(summ.report_by_age_band(clean, rules), "eta_stats", "fascia_eta",
                  measures + ["media_anni_servizio"]),
        long_form(summ.report_by_seniority(clean, rules), "anzianita_stats", "anzianita", measures),
        long_form(summ.salary_band_distribution(clean, rules), "stipendio_distribution", "fascia_stipendio",
                  ["numero_dipendenti"]),
        long_form(summ.pay_position_distribution(clean), "valutazione_distribution", "valutazione_stipendio",
                  ["numero_dipendenti"]),
    ]
    return union_all(parts)


@dataclass
class FullRunResult:
    etl: EtlResult
    summary: DataFrame
    points: DataFrame
    outliers: DataFrame
    histogram: DataFrame


def chart_sections(stored: DataFrame, rules: Rules, order_cols: list[str] = ORDER) -> tuple[list[DataFrame], dict]:
    """The chart tables over the stored clean table, and their long-form sections."""
    box = materialize(dist.box_stats(stored))
    tables = {
        "points": dist.tenure_salary_points(stored, list(order_cols)),
        "outliers": dist.box_outliers(stored, box, order_cols=list(order_cols)),
        "histogram": dist.histogram(stored, bins=rules.histogram_bins),
    }
    sections = [
        long_form(summ.department_headcount(stored), "headcount_reparto", "reparto", ["numero_dipendenti"]),
        long_form(box, "box_stipendio", "reparto", list(dist.BOX_COLUMNS)),
        long_form(dist.shares(stored), "quota_fascia", "fascia_stipendio", ["percentuale"]),
        long_form(dist.group_mean_over_bands(stored, rules), "media_per_fascia_eta", "fascia_eta",
                  ["stipendio_medio"]),
    ]
    return sections, tables


def full_run(
    spark: SparkSession,
    lines: DataFrame,
    table: str = "dipendenti",
    rules: Rules | None = None,
) -> FullRunResult:
    """ETL, then the report and chart tables computed from the *stored* table.

    The scatter points, box-plot outliers and histogram are written as tables
    beside the clean table; the summaries come back in long form.
    """
    rules = rules or Rules()
    etl = run_etl(spark, lines, table, rules)
    stored = spark.table(table)
    sections, tables = chart_sections(stored, rules)
    written = {name: write_table(df, f"{table}_{name}") for name, df in tables.items()}
    summary = union_all([report_bundle(stored, etl.audit, rules), *sections])
    return FullRunResult(etl=etl, summary=summary, points=written["points"],
                         outliers=written["outliers"], histogram=written["histogram"])
