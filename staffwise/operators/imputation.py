"""Gap filling from group statistics.

Fill values come from the de-duplicated rows *before* any gap is filled:
the department mean salary and median hire date, with the mean and median
over all rows as fallbacks for departments that know none. Statistics are
aggregated (partial then final, so department skew does not matter) into a
table of at most one row per department, which is then joined back onto the
rows through a size-checked broadcast: the employee rows are never shuffled
for imputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import from_micros, to_micros, ts_literal
from staffwise.functions.numbers import join_sum_parts, sum_parts
from staffwise.operators.quantiles import floor_lerp_long, order_statistics
from staffwise.session import lookup_join, materialize


def fill_values(
    rows: DataFrame,
    by: str = "reparto",
    salary: str = "stipendio",
    date: str = "data_assunzione",
) -> DataFrame:
    """Per distinct ``by`` value, plus one row with ``by`` null and ``globale``
    true for all rows: ``stipendio_medio`` (mean of known salaries),
    ``data_mediana`` (exact median of known dates, midpoint of the middle two
    rounded down to the microsecond), ``stipendio_mancanti`` and
    ``date_mancanti`` (rows missing each)."""
    # All statistics follow from sums per group and date, so the rows are read once.
    exact, rest = sum_parts(F.col(salary))
    dates = materialize(rows.groupBy(by, date).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(salary).alias("_salaries"), F.sum(exact).alias("_exact"), F.sum(rest).alias("_rest"),
    ))
    salaries, total = F.sum("_salaries"), join_sum_parts(F.sum("_exact"), F.sum("_rest"))
    measures = [
        F.when(salaries > 0, total / salaries).alias("stipendio_medio"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_salaries")), F.lit(0)).cast("bigint").alias("stipendio_mancanti"),
        F.coalesce(F.sum(F.when(F.col(date).isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("date_mancanti"),
    ]
    # The global row is an aggregate of its own, so it is there even when no row is.
    overall = dates.agg(*measures).withColumns({by: F.lit(None).cast(rows.schema[by].dataType), "globale": F.lit(True)})
    means = dates.groupBy(by).agg(*measures).withColumn("globale", F.lit(False)).unionByName(overall)
    micros = to_micros(F.col(date)).alias("_micros")
    both = dates.select(F.col(by), micros, "_rows", F.lit(False).alias("globale")).unionByName(
        dates.select(F.lit(None).cast(rows.schema[by].dataType).alias(by), micros, "_rows", F.lit(True).alias("globale"))
    )
    med = order_statistics(both, ["globale", by], "_micros", {"median": 0.5}, copies="_rows")
    med = med.select(
        "globale", F.col(by).alias("_by"),
        from_micros(floor_lerp_long(F.col("median_lo"), F.col("median_hi"), F.col("median_t"))).alias("data_mediana"),
    )
    joined = means.join(
        med, (means["globale"] == med["globale"]) & means[by].eqNullSafe(med["_by"]), "left"
    ).select(means[by], "stipendio_medio", "data_mediana", "stipendio_mancanti", "date_mancanti", means["globale"])
    return materialize(joined)


def impute(
    survivors: DataFrame,
    fills: DataFrame,
    by: str = "reparto",
    salary: str = "stipendio",
    date: str = "data_assunzione",
    rows: int | None = None,
) -> DataFrame:
    """Fill missing salaries and dates: department value first, global fallback second.

    Known values are never changed. Adds ``stipendio_riempito`` /
    ``data_riempita`` with ``'reparto'``, ``'globale'`` or null, telling which
    step filled the value.
    """
    # The global fallbacks are one row: read them as two literal values.
    glob = fills.where("globale").select("stipendio_medio", "data_mediana").first()
    g_sal = F.lit(glob.stipendio_medio if glob else None).cast("double")
    g_date = ts_literal(glob.data_mediana if glob else None)
    per_group = fills.where(~F.col("globale")).select(
        F.col(by), F.col("stipendio_medio").alias("_d_sal"), F.col("data_mediana").alias("_d_date"),
    ).withColumns({"_g_sal": g_sal, "_g_date": g_date})
    out = lookup_join(survivors, per_group, [by], how="left", null_safe=True, rows=rows)
    s, d = F.col(salary), F.col(date)
    return out.withColumns({
        "stipendio_riempito": F.when(s.isNull() & F.col("_d_sal").isNotNull(), F.lit("reparto"))
                                .when(s.isNull() & F.col("_g_sal").isNotNull(), F.lit("globale")),
        "data_riempita": F.when(d.isNull() & F.col("_d_date").isNotNull(), F.lit("reparto"))
                           .when(d.isNull() & F.col("_g_date").isNotNull(), F.lit("globale")),
        salary: F.coalesce(s, F.col("_d_sal"), F.col("_g_sal")),
        date: F.coalesce(d, F.col("_d_date"), F.col("_g_date")),
    }).drop("_d_sal", "_d_date", "_g_sal", "_g_date")
