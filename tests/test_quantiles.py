"""Exact group quantiles from range slices agree with NumPy, hot groups included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffwise.operators.quantiles import floor_lerp_long, lerp, order_statistics


def test_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.integers(0, 500, 3000)]      # most rows, many repeats
    rows += [("small", float(v)) for v in rng.normal(100, 20, 11)]
    rows += [("one", 42.0), ("two", 1.0), ("two", 4.0), (None, 5.0), (None, 9.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p90": 0.9}
    stats = order_statistics(df, ["g"], "v", probs, slices=7)
    got = {r["g"]: r for r in stats.select(
        "g", "n", *[lerp(F.col(f"{k}_lo"), F.col(f"{k}_hi"), F.col(f"{k}_t")).alias(k) for k in probs]
    ).collect()}
    for group in ("hot", "small", "one", "two", None):
        values = np.array([v for g, v in rows if g == group and v is not None])
        assert got[group]["n"] == len(values)
        for k, p in probs.items():
            assert got[group][k] == pytest.approx(np.percentile(values, p * 100), rel=1e-12)


def test_median_of_timestamps_rounds_down(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), ("b", -3), ("b", 0)], "g STRING, us BIGINT")
    stats = order_statistics(df, ["g"], "us", {"m": 0.5}, slices=3)
    got = {r.g: r.m for r in stats.select("g", floor_lerp_long(F.col("m_lo"), F.col("m_hi"), F.col("m_t")).alias("m")).collect()}
    assert got == {"a": 2, "b": -2}


@pytest.mark.parametrize("bound", ["100000", "10"])
def test_global_rank_in_one_window_and_through_slices(spark, bound):
    from staffwise.operators.ranking import global_rank

    previous = spark.conf.get("staffwise.broadcast.maxRows", "100000")
    spark.conf.set("staffwise.broadcast.maxRows", bound)
    try:
        df = spark.createDataFrame([(f"d{i:03d}", i % 7) for i in range(300)], "v STRING, w INT")
        ranks = [r.r for r in global_rank(df, ["v"], "r", slices=5).orderBy("v").collect()]
    finally:
        spark.conf.set("staffwise.broadcast.maxRows", previous)
    assert ranks == list(range(300))
