"""Final types and derived columns of the clean employee table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.bands import band, tier
from staffwise.functions.dates import ts_literal, whole_days_between
from staffwise.functions.numbers import exact_mean, round_half_even
from staffwise.rules import PAY_ABOVE, PAY_BELOW, PAY_WITHIN, Rules
from staffwise.session import lookup_join


def normalize_types(df: DataFrame) -> DataFrame:
    """Age truncated toward zero to BIGINT, salary DOUBLE, hire date TIMESTAMP_NTZ."""
    return df.withColumns({
        "eta": F.col("eta").cast("bigint"),
        "stipendio": F.col("stipendio").cast("double"),
        "data_assunzione": F.col("data_assunzione").cast("timestamp_ntz"),
    })


def years_of_service(hire: Column, rules: Rules) -> Column:
    """Whole elapsed days to ``as_of`` ÷ days per year, to one decimal; negative for a later hire."""
    days = whole_days_between(hire, ts_literal(rules.as_of))
    return round_half_even(days / F.lit(float(rules.days_per_year)), 1)


def hourly_pay(salary: Column, rules: Rules) -> Column:
    """Annual salary ÷ working hours per year, to two decimals (half to even)."""
    return round_half_even(salary / F.lit(float(rules.hours_per_year)), 2)


def add_derived(df: DataFrame, rules: Rules) -> DataFrame:
    """Tenure, hourly pay, age/salary/seniority bands and the tenure bonus.

    Bonus and seniority read the *rounded* years, so their steps fall at
    whole-day counts that round to the band edges.
    """
    y = F.col("anni_di_servizio")
    # Two projections, so that the time since hiring is worked out once per row.
    df = df.withColumn("anni_di_servizio", years_of_service(F.col("data_assunzione"), rules))
    df = df.withColumn("anni_di_servizio", F.when(y <= 0, F.lit(0.0)).otherwise(y))
    return df.withColumns({
        "stipendio_orario": hourly_pay(F.col("stipendio"), rules),
        "fascia_eta": band(F.col("eta"), rules.age_bands),
        "fascia_stipendio": band(F.col("stipendio"), rules.salary_bands),
        "bonus": tier(y, rules.bonus_tiers, rules.bonus_default),
        "anzianita": band(y, rules.seniority_bands),
    })


def pay_position(df: DataFrame, rules: Rules, by: str = "reparto", salary: str = "stipendio",
                 rows: int | None = None) -> DataFrame:
    """Label each row's salary against the mean of its group, taken over ``df`` itself.

    Above ``mean × pay_high``: 'Sopra Media'; below ``mean × pay_low``:
    'Sotto Media'; otherwise, unknown salary or mean included: 'Nella Media'.
    The group means form a table of one row per group, broadcast back when
    small; ``rows`` is a known bound on the number of groups, if any.
    """
    means = df.groupBy(by).agg(exact_mean(F.col(salary)).alias("_group_mean"))
    out = lookup_join(df, means, [by], how="left", null_safe=True, rows=rows)
    s, m = F.col(salary), F.col("_group_mean")
    label = (F.when(s > m * F.lit(rules.pay_high), F.lit(PAY_ABOVE))
              .when(s < m * F.lit(rules.pay_low), F.lit(PAY_BELOW))
              .otherwise(F.lit(PAY_WITHIN)))
    return out.withColumn("valutazione_stipendio", label).drop("_group_mean")

