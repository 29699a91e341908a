"""Reading the staged Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_EMPLOYEES = "dipendenti_grezzi"
CSV_LINES = "righe_csv"
PERSONNEL_EVENTS = "movimenti_personale"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``.

    Columns are pruned and filters pushed into the scan by the optimizer as
    later steps need."""
    return spark.read.parquet(table_path(folder, name))


def raw_employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_EMPLOYEES)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_LINES)


def personnel_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PERSONNEL_EVENTS)
