"""Banding and tiering as chains of built-in CASE expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.rules import Bands


def band(c: Column, bands: Bands) -> Column:
    """Label of the left-closed interval holding ``c``; null outside all of them."""
    expr = None
    for lo, hi, label in zip(bands.edges[:-1], bands.edges[1:], bands.labels):
        cond = (c >= F.lit(float(lo))) & (c < F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tier(c: Column, tiers: tuple[tuple[float, int], ...], default: int) -> Column:
    """First value whose bound ``c`` is below; ``default`` otherwise or when ``c`` is null."""
    expr = None
    for bound, value in tiers:
        cond = c < F.lit(float(bound))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)).cast("bigint")


def band_domain(spark: SparkSession, name: str, bands: Bands) -> DataFrame:
    """A tiny ``(name, ordinal)`` table listing every label in band order."""
    rows = [(label, i) for i, label in enumerate(bands.labels)]
    return spark.createDataFrame(rows, f"{name} string, _ordinal int")
