"""0-based global ranks of distinct rows.

A rank over a whole table is an ordered scan. The table is range-partitioned
into slices on the ordering columns and materialised (which fixes each row's
slice); a row's rank is its position inside its slice plus the number of rows
in earlier slices. Only the per-slice counts (one row per slice) are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.session import lookup_join, materialize


def global_rank(df: DataFrame, order_cols: list[str], name: str, slices: int | None = None) -> DataFrame:
    """``df`` with ``name``: the 0-based rank of each row by ``order_cols`` (rows must be distinct on them)."""
    spark = df.sparkSession
    df = materialize(df)
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(df.repartitionByRange(slices, *order_cols).withColumn("_slice", F.spark_partition_id()))
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_slice").orderBy(*order_cols)
    ranked = sliced.join(F.broadcast(offsets), "_slice").withColumn(
        name, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    )
    return ranked.drop("_slice", "_offset")


def running_total(df: DataFrame, by: list[str], order: str, value: str, total: str, following: str, slices: int | None = None) -> DataFrame:
    """``df`` with ``total``, the sum of ``value`` over the rows of its group up to and including this one,
    and ``following``, the next row's ``order``. ``order`` must be unique within a group.

    Groups are cut into slices like in ``global_rank``, so a group of any size spans many tasks; what
    passes between slices has one row per slice and group.
    """
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(df.repartitionByRange(slices, *by, order).withColumn("_slice", F.spark_partition_id()))
    parts = sliced.groupBy("_slice", *by).agg(F.sum(value).alias("_sum"), F.min(order).alias("_start"))
    by_slice = Window.partitionBy(*by).orderBy("_slice")
    carried = parts.select(
        "_slice", *by, F.coalesce(F.sum("_sum").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_start").over(by_slice).alias("_next"))
    within = Window.partitionBy("_slice", *by).orderBy(order)
    rows = lookup_join(sliced, carried, ["_slice", *by], "inner", null_safe=True)
    return rows.withColumns({
        total: F.col("_before") + F.sum(value).over(within), following: F.coalesce(F.lead(order).over(within), F.col("_next")),
    }).drop("_slice", "_before", "_next")
