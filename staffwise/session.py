"""Spark session set-up, reliable materialisation and size-checked lookups."""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_MAX_ROWS_CONF = "staffwise.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 100_000


def build_session(
    master: str | None = None,
    app_name: str = "staffwise",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for these jobs: UTC clock, ANSI mode, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Generated methods larger than this are not JIT-compiled by HotSpot;
        # keep whole-stage code under it so the row checks run compiled.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder where checkpoints go.

    Uses the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staffwise-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) "
        "that every executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used where a result feeds several later steps, or where later steps
    depend on how it was partitioned. The rows are written as Parquet
    (columnar and compressed, unlike the row-by-row serialised RDD
    checkpoint), which cuts the lineage: a lost executor never forces the
    upstream shuffles to run again. The files are removed when the process ends.
    """
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), "materialized")
    if folder not in _intermediates:
        _intermediates.add(folder)
        _remove_at_exit(spark, folder)
    path = os.path.join(folder, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Folders of this process's intermediate results. Each lies in a checkpoint folder
# that Spark made for this session alone.
_intermediates: set[str] = set()


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    def remove() -> None:
        # The JVM may have ended before; then the files stay.
        with contextlib.suppress(Exception):
            remove_own_folder(spark, folder)

    atexit.register(remove)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder of files that this process has written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    null_safe: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Join a per-group statistics table onto a large table.

    The statistics table's row count decides the plan: under the bound it is
    broadcast, so the large side is not shuffled at all; above it the join
    falls back to a shuffle join, where adaptive execution splits hot keys.
    ``rows`` is an upper bound the caller has already established (say, the
    number of departments); without it the table is materialised and counted.
    """
    if rows is None:
        small = materialize(small)
        rows = small.count()
    side = F.broadcast(small) if rows <= broadcast_max_rows(big.sparkSession) else small
    if not null_safe:
        return big.join(side, on=on, how=how)
    renamed = side.select(*[F.col(c).alias(f"_lk_{c}") for c in on],
                          *[c for c in side.columns if c not in on])
    cond = None
    for c in on:
        term = big[c].eqNullSafe(renamed[f"_lk_{c}"])
        cond = term if cond is None else cond & term
    return big.join(renamed, on=cond, how=how).drop(*[f"_lk_{c}" for c in on])
