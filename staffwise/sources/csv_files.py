"""Reading CSV export files from storage into the line form the parser takes.

Each file becomes rows of ``(file_name, line_no, line)``: the file's full path,
its 1-based line number and the line's text without the ``\\n`` (a ``\\r``
before it is kept and removed by the parser). Large files are read in splits by
many tasks; a line's number is its place in its split plus the number of lines
in the file's earlier splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.session import lookup_join, materialize


def read_export_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every file under ``path`` whose name matches ``pattern``."""
    lines = materialize(spark.read.text(path, lineSep="\n", pathGlobFilter=pattern).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    splits = lines.groupBy("file_name", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lookup_join(lines, splits, ["file_name", "_split"], how="inner").select(
        "file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
