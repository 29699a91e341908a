"""Row-level validation of raw employee records.

Every check is a built-in column expression, so all of them fuse into the
scan stage under whole-stage code generation: no shuffle, no Python.
The order of the steps matters and is kept: bad salaries and dates are
nulled first (so rows differing only in which bad value they held become
copies), then ages are range-checked, then the required text columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import parse_timestamp, ts_literal, with_parsed_timestamp
from staffwise.functions.numbers import parse_decimal, with_parsed_decimal
from staffwise.functions.text import has_text
from staffwise.rules import Rules

# Reasons a row is dropped, in the order the checks run.
REASON_AGE, REASON_NAME, REASON_SURNAME, REASON_DEPARTMENT, REASON_DUPLICATE = (
    "eta", "nome", "cognome", "reparto", "duplicato",
)


def valid_salary(s: Column) -> Column:
    """The salary if it is a number >= 0 (zero included), else null (negative, NaN, null)."""
    return F.when(~F.isnan(s) & (s >= 0), s)


def negative_salary(s: Column) -> Column:
    """True exactly when the salary is a number below zero (false for NaN and null)."""
    return F.coalesce(~F.isnan(s) & (s < 0), F.lit(False))


def nullify_negative_salary(df: DataFrame, col: str = "stipendio") -> DataFrame:
    """Negative and NaN salaries become null; every row stays. Adds ``negativo``."""
    return df.withColumns({"negativo": negative_salary(F.col(col)), col: valid_salary(F.col(col))})


def parse_hire_date(df: DataFrame, col: str = "data_assunzione") -> DataFrame:
    """Hire-date text to TIMESTAMP_NTZ; what does not parse becomes null."""
    return df.withColumn(col, parse_timestamp(F.col(col)))


def nullify_after(df: DataFrame, col: str, as_of: _dt.datetime, flag: str = "futura") -> DataFrame:
    """Values strictly after ``as_of`` become null; the row stays. ``flag`` marks them."""
    c, limit = F.col(col), ts_literal(as_of)
    return df.withColumns({flag: F.coalesce(c > limit, F.lit(False)), col: F.when(c <= limit, c)})


def coerce_age(df: DataFrame, col: str = "eta") -> DataFrame:
    """Age text to DOUBLE, fraction kept; anything that is not a plain finite number is null."""
    return df.withColumn(col, parse_decimal(F.col(col)))


def age_in_range(age: Column, rules: Rules) -> Column:
    return F.coalesce(age.between(F.lit(float(rules.age_min)), F.lit(float(rules.age_max))), F.lit(False))


def keep_between(df: DataFrame, col: str, rules: Rules) -> DataFrame:
    """Rows whose (already coerced) age lies in the valid range, both ends included."""
    return df.where(age_in_range(F.col(col), rules))


def require_text(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Rows whose ``cols`` all hold some non-blank text; values are not trimmed."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & has_text(F.col(c))
    return df.where(cond)


def check_rows(raw: DataFrame, rules: Rules, skip_text_checks: dict[str, Column] | None = None) -> DataFrame:
    """Apply every row-level cleaning step and tag each row with its first failed check.

    Output keeps all input columns with ``stipendio`` nulled when invalid,
    ``data_assunzione`` parsed and nulled when in the future, ``eta`` coerced
    to a number, plus ``negativo``, ``futura`` and ``motivo`` (null when the
    row passes every check). ``skip_text_checks`` maps a text column to a
    boolean column that, when true, skips that column's check for the row
    (used when an export lacks the column). Parsing happens in projections of
    its own, so each text is read once per row.
    """
    skip = skip_text_checks or {}
    staged = with_parsed_decimal(with_parsed_timestamp(raw, "data_assunzione", "_parsed"), "eta", "_age")
    s, parsed, age = F.col("stipendio"), F.col("_parsed"), F.col("_age")
    limit = ts_literal(rules.as_of)
    reason = F.when(~age_in_range(age, rules), F.lit(REASON_AGE))
    for c in rules.required_text:
        ok = has_text(F.col(c))
        if c in skip:
            ok = ok | F.coalesce(skip[c], F.lit(False))
        reason = reason.when(~ok, F.lit(c))
    return staged.withColumns({
        "negativo": negative_salary(s),
        "stipendio": valid_salary(s),
        "futura": F.coalesce(parsed > limit, F.lit(False)),
        "data_assunzione": F.when(parsed <= limit, parsed),
        "eta": age,
        "motivo": reason,
    }).drop("_parsed", "_age")
