"""Distribution tables behind the charts: box plots, shares, means, scatter codes, histogram.

The numbers a plotting library would compute while drawing are computed
here as Spark aggregates, so they scale with the table. Per-row work only
meets small per-group tables (broadcast after a size check) or one-row
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.bands import band_domain
from staffwise.functions.numbers import exact_mean
from staffwise.operators.quantiles import lerp, order_statistics
from staffwise.operators.ranking import global_rank
from staffwise.rules import Rules
from staffwise.session import lookup_join, materialize

QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}
BOX_COLUMNS = ("numero", "q1", "mediana", "q3", "baffo_inferiore", "baffo_superiore", "numero_outlier")


def _quartiles_exact(values: DataFrame, by: str, value: str) -> DataFrame:
    stats = order_statistics(values, [by], value, QUARTILES)
    return stats.select(
        by, F.col("n").cast("bigint").alias("numero"),
        *[lerp(F.col(f"{q}_lo"), F.col(f"{q}_hi"), F.col(f"{q}_t")).alias(q) for q in QUARTILES],
    )


def _quartiles_approx(values: DataFrame, by: str, value: str, accuracy: int) -> DataFrame:
    # A sketch returns the value at rank ceil(n p); just above a quarter, that rank is never one too low.
    probs = F.array(*[F.lit(0.2501 if p == 0.25 else p) for p in QUARTILES.values()])
    stats = values.groupBy(by).agg(
        F.count(value).alias("numero"), F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return stats.select(by, "numero", *[F.col("_q")[i].alias(q) for i, q in enumerate(QUARTILES)])


def box_stats(
    clean: DataFrame,
    by: str = "reparto",
    value: str = "stipendio",
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: ``numero``, quartiles, whiskers at 1.5 IQR and the outlier count.

    Quartiles interpolate linearly at ``(n-1)p``. With ``exact=False`` they
    come from a mergeable quantile sketch (``percentile_approx``, rank error
    at most ``n / accuracy``) for very large groups. Whiskers are the most
    extreme values inside the fences, never inside the box. They are found
    from distinct ``(group, value)`` counts, so the pass over the values
    aggregates before it shuffles.
    """
    values = clean.where(F.col(value).isNotNull()).select(by, value)
    quart = _quartiles_exact(values, by, value) if exact else _quartiles_approx(values, by, value, accuracy)
    iqr = F.col("q3") - F.col("q1")
    quart = materialize(quart.withColumns({
        "_lo_fence": F.col("q1") - F.lit(1.5) * iqr,
        "_hi_fence": F.col("q3") + F.lit(1.5) * iqr,
    }))
    groups = quart.count()
    counts = values.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    v = F.col(value)
    fenced = lookup_join(counts, quart, [by], how="inner", null_safe=True, rows=groups).groupBy(by).agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("_min_in"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("_max_in"),
        F.sum(F.when((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")), F.col("_c")).otherwise(0))
         .cast("bigint").alias("numero_outlier"),
    )
    out = lookup_join(quart, fenced, [by], how="left", null_safe=True, rows=groups)
    return out.select(
        by, "numero", "q1", "mediana", "q3",
        F.least(F.col("q1"), F.col("_min_in")).alias("baffo_inferiore"),
        F.greatest(F.col("q3"), F.col("_max_in")).alias("baffo_superiore"),
        "numero_outlier",
    )


def box_outliers(clean: DataFrame, stats: DataFrame, by: str = "reparto", value: str = "stipendio",
                 order_cols: list[str] = ("riga",)) -> DataFrame:
    """The rows whose value lies beyond their group's whiskers."""
    whiskers = stats.select(by, "baffo_inferiore", "baffo_superiore")
    v = F.col(value)
    rows = clean.where(v.isNotNull()).select(*order_cols, by, value)
    joined = lookup_join(rows, whiskers, [by], how="inner", null_safe=True)
    return joined.where((v < F.col("baffo_inferiore")) | (v > F.col("baffo_superiore"))).select(
        *order_cols, by, value
    )


def shares(clean: DataFrame, col: str = "fascia_stipendio") -> DataFrame:
    """Each present value's row count and percentage of the non-null rows, to one decimal."""
    counts = materialize(
        clean.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("numero_dipendenti"))
    )
    total = counts.agg(F.sum("numero_dipendenti")).first()[0] or 0
    pct = F.rint(F.lit(1000.0) * F.col("numero_dipendenti") / F.lit(total)) / F.lit(10.0)
    return counts.select(col, "numero_dipendenti", pct.alias("percentuale"))


def group_mean_over_bands(clean: DataFrame, rules: Rules | None = None, key: str = "fascia_eta",
                          value: str = "stipendio") -> DataFrame:
    """Unrounded mean of ``value`` for every age band, null for an empty band."""
    rules = rules or Rules()
    means = clean.where(F.col(key).isNotNull()).groupBy(key).agg(exact_mean(F.col(value)).alias("stipendio_medio"))
    domain = band_domain(clean.sparkSession, key, rules.age_bands)
    return domain.join(F.broadcast(means), key, "left").orderBy("_ordinal").drop("_ordinal")


def category_codes(clean: DataFrame, col: str = "reparto") -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based rank in code-point order."""
    distinct = clean.where(F.col(col).isNotNull()).select(col).distinct()
    ranked = global_rank(distinct, [col], "codice_reparto")
    return ranked.withColumn("codice_reparto", F.col("codice_reparto").cast("int"))


def tenure_salary_points(clean: DataFrame, order_cols: list[str] = ("riga",)) -> DataFrame:
    """One scatter point per clean row with its department's numeric code."""
    codes = category_codes(clean)
    rows = clean.select(*order_cols, "anni_di_servizio", "stipendio", "reparto")
    return lookup_join(rows, codes, ["reparto"], how="left", null_safe=True).select(
        *order_cols, "anni_di_servizio", "stipendio", "reparto", "codice_reparto"
    )


def histogram(clean: DataFrame, value: str = "stipendio", bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins from the least to the greatest value; the last bin is closed.

    A value's bin is the number of inner edges at or below it. A constant
    column is widened by 0.5 on each side. Empty bins are listed with 0.
    """
    values = clean.where(F.col(value).isNotNull()).select(value)
    lo, hi = values.agg(F.min(value), F.max(value)).first()
    spark = clean.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin INT, inizio DOUBLE, fine DOUBLE, conteggio BIGINT")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.lit(lo) + i * F.lit(width)

    v = F.col(value)
    index = sum((F.when(edge(F.lit(float(i))) <= v, 1).otherwise(0) for i in range(1, bins)), F.lit(0))
    counts = values.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("conteggio"))
    b = F.col("bin").cast("double")
    slots = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = slots.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        F.when(F.col("bin") == 0, F.lit(lo)).otherwise(edge(b)).alias("inizio"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(edge(b + 1)).alias("fine"),
        F.coalesce(F.col("conteggio"), F.lit(0)).cast("bigint").alias("conteggio"),
    )
    return out.orderBy("bin")
