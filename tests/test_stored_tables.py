"""Stored tables survive failed loads, SQL reads what is stored, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import rows_of
from pyspark.sql import functions as F

from staffwise import jobs
from staffwise.operators.imputation import fill_values
from staffwise.plans.cleaning import Cleaning
from staffwise.sources import catalog
from staffwise.sources.csv_files import read_export_lines
from staffwise.sources.tables import raw_employees
from staged import data_root


def test_failed_load_leaves_the_old_table(spark):
    catalog.write_table(spark.range(3), "da_tenere")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="broken row"):
        catalog.write_table(broken, "da_tenere")
    assert spark.table("da_tenere").count() == 3
    catalog.write_table(spark.range(7), "da_tenere")
    assert spark.table("da_tenere").count() == 7
    catalog.write_table(spark.range(2).withColumn("x", F.lit("a")), "da_tenere")
    assert spark.table("da_tenere").columns == ["id", "x"]


def test_sql_on_a_missing_table_is_empty(spark):
    assert catalog.run_sql(spark, "SELECT * FROM non_esiste", "non_esiste").count() == 0


def test_clean_rows_do_not_depend_on_partitioning(spark):
    raw = raw_employees(spark, f"{data_root()}/sf0.001")
    one, seven = (rows_of(Cleaning(raw.repartition(n)).clean.toPandas()) for n in (1, 7))
    assert one == seven


def test_fill_values_of_no_rows_have_a_global_row(spark):
    empty = spark.createDataFrame([], "reparto STRING, stipendio DOUBLE, data_assunzione TIMESTAMP_NTZ")
    rows = fill_values(empty).collect()
    assert [(r.reparto, r.stipendio_medio, r.stipendio_mancanti, r.globale) for r in rows] == [(None, None, 0, True)]


def test_fill_values_read_each_row_once(spark):
    # Made-up salaries and dates.
    day = dt.datetime(2020, 1, 1)
    records = [("IT", 10.0, day), ("IT", 20.5, day), ("IT", None, dt.datetime(2020, 1, 5)), ("HR", None, None), (None, 7.0, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(record):
        read.add(1)
        return record

    rows = spark.createDataFrame(spark.sparkContext.parallelize(records, 2).map(counted),
                                 "reparto STRING, stipendio DOUBLE, data_assunzione TIMESTAMP_NTZ")
    got = {(r.reparto, r.globale): (r.stipendio_medio, r.data_mediana, r.stipendio_mancanti, r.date_mancanti)
           for r in fill_values(rows).collect()}
    assert got == {("IT", False): (15.25, day, 1, 0), ("HR", False): (None, None, 1, 1), (None, False): (7.0, None, 0, 1),
                   (None, True): (12.5, day, 2, 2)}
    assert read.value == len(records)


def test_large_files_are_read_in_splits_and_equal_names_stay_apart(spark, tmp_path):
    for folder, count in (("a", 3000), ("b", 2)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "export.csv").write_text("".join(f"{folder}{i}\n" for i in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_export_lines(spark, f"{tmp_path}/*").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3002 and len({r.file_name for r in lines}) == 2
    assert all(r.line == f"{r.file_name.split('/')[-2]}{r.line_no}" for r in lines)


def test_full_run_reports_the_stored_table(spark):
    rows = jobs.full_run(spark, f"{data_root()}/sf0.001").toPandas()
    stored = spark.table("dipendenti")
    sections = rows.columns[0]
    assert {"totale", "pulizia", "reparto_stats", "headcount_reparto", "box_stipendio"} <= set(rows[sections])
    assert rows[rows[sections] == "totale"].iloc[0, -1] == stored.count() > 0
    assert spark.table("dipendenti_points").count() == stored.count()


def test_applying_events_again_changes_nothing(spark):
    folder = f"{data_root()}/sf0.001"
    first, again = (rows_of(jobs.apply_personnel_events(spark, folder, table="organico").toPandas()) for _ in range(2))
    assert first == again
    assert spark.table("organico").count() == len(first)
