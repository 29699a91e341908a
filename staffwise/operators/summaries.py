"""Summary tables over the clean employee table.

Every summary is one partial/final hash aggregate, so a department holding
a large share of the rows costs nothing extra. The results have one row per
group (or per band label), so sorting and padding them with empty bands
happens on a handful of rows. Stored views and report tables look alike but
differ on purpose: views count every row, keep a null group and are
unrounded; reports count non-null ids, show every band and round to two
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.bands import band_domain
from staffwise.functions.numbers import exact_mean, round_half_even, rounded_exact_mean
from staffwise.rules import PAY_ABOVE, PAY_BELOW, PAY_WITHIN, Bands, Rules


def _salary_stats(counted: Column) -> list[Column]:
    return [
        counted.alias("numero_dipendenti"),
        exact_mean(F.col("stipendio")).alias("stipendio_medio"),
        F.min("stipendio").alias("stipendio_min"),
        F.max("stipendio").alias("stipendio_max"),
    ]


def _rounded(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: round_half_even(F.col(c), 2) for c in cols})


def view_by_department(clean: DataFrame) -> DataFrame:
    """Per department: all rows counted, salary statistics, mean tenure, total bonus."""
    return clean.groupBy("reparto").agg(
        *_salary_stats(F.count(F.lit(1))),
        F.avg("anni_di_servizio").alias("media_anni_servizio"),
        F.sum("bonus").cast("bigint").alias("totale_bonus"),
    )


def view_by_age_band(clean: DataFrame) -> DataFrame:
    """Per age band present (a null band is its own group): counts, salary statistics, mean tenure."""
    return clean.groupBy("fascia_eta").agg(
        *_salary_stats(F.count(F.lit(1))), F.avg("anni_di_servizio").alias("media_anni_servizio")
    )


def view_by_seniority(clean: DataFrame) -> DataFrame:
    """Per seniority band present (a null band is its own group): counts and salary statistics."""
    return clean.groupBy("anzianita").agg(*_salary_stats(F.count(F.lit(1))))


def report_by_department(clean: DataFrame) -> DataFrame:
    """Per department, in name order: non-null ids counted, rounded salary, age and tenure statistics."""
    agg = clean.groupBy("reparto").agg(
        *_salary_stats(F.count("id")),
        rounded_exact_mean(F.col("eta"), 0).alias("eta_media"),
        rounded_exact_mean(F.col("anni_di_servizio"), 1).alias("media_anni_servizio"),
        F.sum("bonus").cast("bigint").alias("totale_bonus"),
    )
    agg = _rounded(agg, ["stipendio_medio", "stipendio_min", "stipendio_max", "eta_media", "media_anni_servizio"])
    return agg.orderBy("reparto")


def _over_domain(agg: DataFrame, key: str, bands: Bands, count_col: str) -> DataFrame:
    """Every label of ``bands`` in band order, with ``agg``'s measures (count 0 when absent).

    ``agg`` has at most one row per label, so it is broadcast.
    """
    domain = band_domain(agg.sparkSession, key, bands)
    out = domain.join(F.broadcast(agg), key, "left").withColumn(
        count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")
    )
    return out.orderBy("_ordinal").drop("_ordinal")


def report_by_age_band(clean: DataFrame, rules: Rules | None = None) -> DataFrame:
    """All four age bands in band order, empty ones included; ids counted; rounded."""
    rules = rules or Rules()
    agg = clean.where(F.col("fascia_eta").isNotNull()).groupBy("fascia_eta").agg(
        *_salary_stats(F.count("id")), rounded_exact_mean(F.col("anni_di_servizio"), 1).alias("media_anni_servizio")
    )
    agg = _rounded(agg, ["stipendio_medio", "stipendio_min", "stipendio_max", "media_anni_servizio"])
    return _over_domain(agg, "fascia_eta", rules.age_bands, "numero_dipendenti")


def report_by_seniority(clean: DataFrame, rules: Rules | None = None) -> DataFrame:
    """All four seniority bands in band order, empty ones included; ids counted; rounded."""
    rules = rules or Rules()
    agg = clean.where(F.col("anzianita").isNotNull()).groupBy("anzianita").agg(*_salary_stats(F.count("id")))
    agg = _rounded(agg, ["stipendio_medio", "stipendio_min", "stipendio_max"])
    return _over_domain(agg, "anzianita", rules.seniority_bands, "numero_dipendenti")


def value_counts(df: DataFrame, col: str, order: str = "desc", name: str = "numero_dipendenti") -> DataFrame:
    """Rows per non-null value of ``col``: largest first (ties by value) or by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    if order == "desc":
        return counts.orderBy(F.desc(name), F.asc(col))
    return counts.orderBy(col)


def salary_band_distribution(clean: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Rows per salary band, all three bands in band order, zeros included."""
    rules = rules or Rules()
    counts = clean.where(F.col("fascia_stipendio").isNotNull()).groupBy("fascia_stipendio").agg(
        F.count(F.lit(1)).alias("numero_dipendenti")
    )
    return _over_domain(counts, "fascia_stipendio", rules.salary_bands, "numero_dipendenti")


def pay_position_distribution(clean: DataFrame) -> DataFrame:
    """Rows per pay position present, largest first."""
    return value_counts(clean, "valutazione_stipendio")


def department_headcount(clean: DataFrame) -> DataFrame:
    """Rows per department (null id included), largest first, ties by name."""
    return value_counts(clean, "reparto")


def age_band_headcount(clean: DataFrame) -> DataFrame:
    """Rows per age band present, by label."""
    return value_counts(clean, "fascia_eta", order="key")


def total_headcount(clean: DataFrame) -> DataFrame:
    """Number of clean rows."""
    return clean.agg(F.count(F.lit(1)).alias("numero_dipendenti"))


def pay_position_by_department(clean: DataFrame) -> DataFrame:
    """Per department, how many rows are above, within and below the department mean."""
    label = F.col("valutazione_stipendio")
    return clean.groupBy("reparto").agg(
        F.count_if(label == PAY_ABOVE).alias("sopra_media"),
        F.count_if(label == PAY_WITHIN).alias("nella_media"),
        F.count_if(label == PAY_BELOW).alias("sotto_media"),
    )


def salary_band_ranking(clean: DataFrame) -> DataFrame:
    """Salary bands present, largest first, as the two-column overview table."""
    return value_counts(clean, "fascia_stipendio").toDF("Fascia Stipendio", "Numero Dipendenti")


def preview(clean: DataFrame, order_cols: list[str] = ("riga",), n: int = 5) -> DataFrame:
    """The first ``n`` clean rows in load order (a top-k, not a full sort)."""
    return clean.orderBy(*order_cols).limit(n)
