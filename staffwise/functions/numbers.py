"""Numeric coercion and rounding as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.text import strip_blanks

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point and digits), optional exponent. No words, no NaN, no suffixes.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_decimal(text: Column, strip: bool = True) -> Column:
    """Text to DOUBLE when it is a plain finite decimal number, else null.

    ``' 35 '`` → 35, ``'3e1'`` → 30, ``'29.9'`` → 29.9; ``'35d'``, ``'NaN'``,
    ``'inf'``, words and empty text → null. Plain ``try_cast`` would accept
    ``'35d'`` and ``'NaN'``, hence the pattern guard. For whole tables prefer
    ``with_parsed_decimal``, which reads each text once.
    """
    t = strip_blanks(text) if strip else text
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(v), v)


def with_parsed_decimal(df: DataFrame, source: str, target: str, strip: bool = True) -> DataFrame:
    """``df`` with ``target`` = ``source`` read as by ``parse_decimal``, in stages.

    Each stage is its own projection (the optimizer keeps a projection whose
    result is used several times), so a text is stripped and cast once per
    row instead of once per place it is used.
    """
    text, value = f"_{target}_text", f"_{target}_value"
    t = strip_blanks(F.col(source)) if strip else F.col(source)
    return (df.withColumn(text, t)
              .withColumn(value, F.when(F.col(text).rlike(DECIMAL_PATTERN), F.col(text).try_cast("double")))
              .withColumn(target, F.when(is_finite(F.col(value)), F.col(value)))
              .drop(text, value))


def parse_long(text: Column) -> Column:
    """Text to BIGINT when it is an optional sign and digits fitting 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def round_half_even(c: Column, decimals: int) -> Column:
    """Scale by 10**decimals, round half to even, unscale (NumPy's ``round``).

    Spark's ``round``/``bround`` round the exact decimal value and disagree
    with scaling in double precision on values such as 20.125.
    """
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def exact_sum(c: Column) -> Column:
    """Sum that does not depend on the order in which rows are added; 0 if there are no values.

    Values are summed as decimals with eight places. What they have beyond these
    is summed as DOUBLE: far too little to show in the result, save for values
    of 10**20 and more, which do not fit and are added there as a whole.
    """
    return join_sum_parts(*map(F.sum, sum_parts(c)))


def sum_parts(c: Column) -> tuple[Column, Column]:
    """The decimal part of a value and its rest, as ``exact_sum`` adds them up.

    Sums of each, taken in several steps, give the same total by ``join_sum_parts``."""
    exact = c.try_cast("decimal(28,8)")
    return exact, c - F.coalesce(exact.cast("double"), F.lit(0.0))


def join_sum_parts(exact: Column, rest: Column) -> Column:
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def exact_mean(c: Column) -> Column:
    """Mean of the known values, from their ``exact_sum``."""
    return F.when(F.count(c) > 0, exact_sum(c) / F.count(c))


def rounded_exact_mean(c: Column, value_decimals: int, decimals: int = 2) -> Column:
    """Mean of values that are exact decimals, rounded half to even with no float error.

    Tenure is rounded to one decimal and ages are whole, so their means often
    fall exactly on a two-decimal tie (four values averaging 2.325). In
    DOUBLE, which side of the tie a mean lands on depends on the order rows
    are added in, i.e. on partitioning. Here the values are summed as
    integers (``value_decimals`` places) and the quotient is rounded in
    integer arithmetic, so a tie is exact and always goes to the even digit.
    Null values are left out; no values give null.
    """
    if decimals < value_decimals:
        raise ValueError("decimals must be at least value_decimals")
    scaled = F.rint(c * F.lit(float(10 ** value_decimals))).cast("bigint")
    num = F.sum(scaled) * F.lit(10 ** (decimals - value_decimals))
    den = F.count(scaled)
    rem = F.pmod(num, den)
    q = (num - rem).cast("bigint") / den
    q = q.cast("bigint")
    up = F.when(rem * 2 > den, 1).when((rem * 2 == den) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(den > 0, (q + up) / F.lit(float(10 ** decimals)))
