"""Publishing the clean table: overwrite, views, read-back and ad-hoc SQL.

The stored table is a Parquet catalog table. Every write goes to a fresh
folder and re-points the table to it, so a reader that resolved the table
earlier keeps a consistent snapshot while a new load replaces it. Views are
plain SQL over the table name, re-created on every load, so they always
show the current contents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffwise.session import ensure_checkpoint_dir

SCRATCH_CONF = "staffwise.tables.dir"

# The three summary views and the SQL that defines each over the clean table.
VIEWS = {
    "analisi_per_reparto": """
        SELECT reparto,
               COUNT(*) AS numero_dipendenti,
               AVG(stipendio) AS stipendio_medio,
               MIN(stipendio) AS stipendio_min,
               MAX(stipendio) AS stipendio_max,
               AVG(anni_di_servizio) AS media_anni_servizio,
               CAST(SUM(bonus) AS BIGINT) AS totale_bonus
        FROM {table} GROUP BY reparto""",
    "analisi_per_fascia_eta": """
        SELECT fascia_eta,
               COUNT(*) AS numero_dipendenti,
               AVG(stipendio) AS stipendio_medio,
               MIN(stipendio) AS stipendio_min,
               MAX(stipendio) AS stipendio_max,
               AVG(anni_di_servizio) AS media_anni_servizio
        FROM {table} GROUP BY fascia_eta""",
    "analisi_per_anzianita": """
        SELECT anzianita,
               COUNT(*) AS numero_dipendenti,
               AVG(stipendio) AS stipendio_medio,
               MIN(stipendio) AS stipendio_min,
               MAX(stipendio) AS stipendio_max
        FROM {table} GROUP BY anzianita""",
}


def tables_root(spark: SparkSession) -> str:
    """Folder for tables written by the jobs: ``staffwise.tables.dir`` if set,
    else a folder inside the session's shared checkpoint folder."""
    configured = spark.conf.get(SCRATCH_CONF, None)
    return configured or os.path.join(ensure_checkpoint_dir(spark), "tables")


def fresh_location(spark: SparkSession, name: str) -> str:
    return os.path.join(tables_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing whatever it held; returns the stored rows.

    The files are written first, into a folder that must not exist yet. Only
    then does the table point to them, so a failed load leaves it as it was.
    """
    spark = df.sparkSession
    location = location or fresh_location(spark, name)
    df.write.parquet(location)
    stored = spark.read.parquet(location)
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source="parquet")
    return stored


def register_views(spark: SparkSession, table: str = "dipendenti") -> DataFrame:
    """(Re-)create the summary views over ``table``; one row per view with its row count."""
    counts = []
    for view, body in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {body.format(table=table)}")
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("numero_righe"))
                      .select(F.lit(view).alias("vista"), "numero_righe"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def row_count(spark: SparkSession, table: str = "dipendenti") -> DataFrame:
    """How many rows the stored table holds."""
    return spark.table(table).agg(F.count(F.lit(1)).alias("numero_righe"))


def run_sql(spark: SparkSession, sql: str, table: str = "dipendenti") -> DataFrame:
    """Run ``sql`` against the stored table and its views; empty when the table does not exist."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], StructType([]))
    return spark.sql(sql)


def read_columns(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """A column subset of a stored table (only those columns are read from storage)."""
    return spark.table(table).select(*columns)
