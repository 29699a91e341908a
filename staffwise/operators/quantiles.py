"""Exact per-group quantiles without sending a group to one task.

Quantile ``p`` of ``n`` sorted values interpolates between the values at
0-based ranks ``floor((n-1)p)`` and ``ceil((n-1)p)``. To find those values:

1. Values are pre-aggregated to distinct ``(group, value, count)`` rows with
   map-side combining.
2. Those rows are range-partitioned on ``(group, value)`` into slices and
   materialised, which fixes each row's slice. A hot group simply spans
   several slices.
3. Per ``(slice, group)`` totals (at most slices + groups rows) give, by a
   running sum over slices, how many values of the group lie in earlier
   slices.
4. A running sum inside each ``(slice, group)`` then gives every distinct
   value its rank range, and one more aggregate picks the values at the
   wanted ranks.

No step holds more than one slice of one group, and the only per-group
state is a handful of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.session import materialize


def order_statistics(
    df: DataFrame,
    by: list[str],
    value: str,
    probs: dict[str, float],
    slices: int | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Per group of ``by``: ``n`` (non-null values) and, for each ``name: p``,
    ``{name}_lo`` and ``{name}_hi`` (values at the two ranks around
    ``(n-1)p``) and ``{name}_t`` (the interpolation weight). Groups without
    a non-null value give no row. ``copies`` names a column that tells how many
    equal rows a row stands for.
    """
    spark = df.sparkSession
    by = list(by)
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*by, value).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("_c")))
    sliced = materialize(
        counts.repartitionByRange(slices, *by, value).withColumn("_slice", F.spark_partition_id())
    )
    per_slice = sliced.groupBy("_slice", *by).agg(F.sum("_c").alias("_slice_n"))
    over_group = Window.partitionBy(*by)
    earlier = over_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice", *by,
        F.coalesce(F.sum("_slice_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_slice_n").over(over_group).alias("n"),
    )
    # The offsets join back on (slice, group) as a shuffle join; the running sum
    # below is partitioned the same way, so the join's exchange serves it too.
    within = Window.partitionBy("_slice", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    keys = ["_slice", *by]
    cond = None
    for c in keys:
        term = sliced[c].eqNullSafe(offsets[c])
        cond = term if cond is None else cond & term
    joined = sliced.join(offsets, cond, "inner").select(sliced["*"], "_before", "n")
    ranked = (joined
              .withColumn("_end", F.col("_before") + F.sum("_c").over(within))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    aggs = [F.max("n").alias("n")]
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        for suffix, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_start") <= rank) & (rank < F.col("_end"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"{name}_{suffix}"))
    out = ranked.groupBy(*by).agg(*aggs)
    return out.withColumns({
        f"{name}_t": (F.col("n") - 1) * F.lit(float(p)) - F.floor((F.col("n") - 1) * F.lit(float(p)))
        for name, p in probs.items()
    })


def lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation in double precision, as NumPy computes it."""
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def floor_lerp_long(lo: Column, hi: Column, t: Column) -> Column:
    """Interpolation between two BIGINTs, rounded down to a whole unit."""
    return lo + F.floor((hi - lo).cast("double") * t).cast("bigint")

