"""Keep-first de-duplication as one partial/final hash aggregate.

Rows are copies when they are equal on every key column (null equals null).
The survivor of each group is the row that comes first in load order.
Instead of ranking rows inside each group with a window (which would send a
whole group, however large, to one task), the survivor's load position and
id are carried by ``min`` / ``min_by`` aggregates: each map task collapses its
share of a group to one row before the shuffle, so a hot group of copies
costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPY_KEY = ("nome", "cognome", "reparto", "eta", "stipendio", "data_assunzione")


def order_value(order_cols: list[str]) -> Column:
    """One orderable value for the load position (a struct when it has several parts)."""
    if len(order_cols) == 1:
        return F.col(order_cols[0])
    return F.struct(*[F.col(c) for c in order_cols])


def keep_first(
    df: DataFrame,
    key: tuple[str, ...] = COPY_KEY,
    order_cols: list[str] = ("riga",),
    carry: tuple[str, ...] = ("id",),
    flags: tuple[str, ...] = (),
) -> DataFrame:
    """One row per group of copies: the key, the first row's order columns and
    ``carry`` columns, and ``copie``, the size of the group. ``flags`` names
    boolean columns; each becomes the number of the group's rows where it is true."""
    order_cols = list(order_cols)
    first = order_value(order_cols)
    aggs = [F.min(first).alias("_first"), F.count(F.lit(1)).alias("copie")]
    aggs += [F.min_by(F.col(c), first).alias(c) for c in carry]
    aggs += [F.count_if(F.col(c)).alias(c) for c in flags]
    out = df.groupBy(*key).agg(*aggs)
    if len(order_cols) == 1:
        out = out.withColumnRenamed("_first", order_cols[0])
    else:
        out = out.select("*", *[F.col(f"_first.{c}").alias(c) for c in order_cols]).drop("_first")
    return out


def copies_with_survivor(
    df: DataFrame,
    survivors: DataFrame,
    key: tuple[str, ...] = COPY_KEY,
    order_cols: list[str] = ("riga",),
) -> DataFrame:
    """Every row of ``df`` that is not its group's survivor, next to the survivor.

    The survivors table has exactly one row per key, so a hot key only makes
    the ``df`` side large; adaptive execution splits such partitions of the
    shuffle join.
    """
    order_cols = list(order_cols)
    kept = survivors.select(
        *[F.col(c).alias(f"_k_{c}") for c in key],
        *[F.col(c).alias(f"{c}_tenuta") for c in order_cols],
        F.col("id").alias("id_tenuto"),
    )
    cond = None
    for c in key:
        term = df[c].eqNullSafe(kept[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = df.join(kept, on=cond, how="inner")
    differs = None
    for c in order_cols:
        term = ~F.col(c).eqNullSafe(F.col(f"{c}_tenuta"))
        differs = term if differs is None else differs | term
    return joined.where(differs).drop(*[f"_k_{c}" for c in key])
