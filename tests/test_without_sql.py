"""Jobs whose results plain SQL cannot state, checked by brute force or by their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from frames import diff
from pyspark.sql import Window
from pyspark.sql import functions as F
from staged import data_root, duck_over
from test_csv_exports import split_line

from staffwise import jobs
from staffwise.plans.cleaning import Cleaning
from staffwise.rules import RAW_COLUMNS, Rules


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_approximate_box_quartiles_are_within_rank_tolerance(spark, folder):
    clean = jobs.clean_employees(spark, folder).select("reparto", "stipendio").toPandas().dropna()
    approx = jobs.approx_salary_box_stats(spark, folder).toPandas().set_index("reparto")
    for dept, values in clean.groupby("reparto")["stipendio"]:
        x = np.sort(values.to_numpy())
        n = len(x)
        row = approx.loc[dept]
        assert row["numero"] == n
        for col, p in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)):
            ranks = np.nonzero(x == row[col])[0]
            assert len(ranks) > 0, (dept, col)
            # In small groups no value may lie within 0.01 n of rank (n-1)p (n = 2, p = 0.25);
            # only there is the estimate allowed to be off by up to one rank.
            possible = np.min(np.abs(np.arange(n) - (n - 1) * p)) <= 0.01 * n
            assert np.min(np.abs(ranks - (n - 1) * p)) <= (0.01 * n if possible else 1.0) + 1e-9, (dept, col)
        assert row["q1"] <= row["mediana"] <= row["q3"]
        lo_fence = row["q1"] - 1.5 * (row["q3"] - row["q1"])
        hi_fence = row["q3"] + 1.5 * (row["q3"] - row["q1"])
        assert row["baffo_inferiore"] == min(row["q1"], x[x >= lo_fence].min())
        assert row["baffo_superiore"] == max(row["q3"], x[x <= hi_fence].max())
        outliers = int(((x < row["baffo_inferiore"]) | (x > row["baffo_superiore"])).sum())
        assert row["numero_outlier"] == outliers


def test_approximate_distinct_counts_are_within_five_percent(spark, folder):
    con = duck_over(folder)
    columns = [c for c, *_ in con.execute("DESCRIBE dipendenti_grezzi").fetchall()]
    exact = {c: con.execute(f"SELECT count(DISTINCT {c}) FROM dipendenti_grezzi").fetchone()[0] for c in columns}
    got = jobs.approx_distinct_profile(spark, folder).toPandas().set_index("colonna")["valori_distinti_stimati"]
    assert set(got.index) == set(columns)
    for column in columns:
        assert abs(got[column] - exact[column]) <= 0.05 * exact[column], column


def test_csv_file_audit_matches_plain_counting(spark, folder):
    lines = pd.read_parquet(os.path.join(folder, "righe_csv.parquet"))
    got = jobs.csv_file_audit(spark, folder).toPandas().set_index("file_name").sort_index()
    rows = []
    for name, group in lines.groupby("file_name"):
        text = dict(zip(group["line_no"], group["line"]))
        header = split_line(text[1].removeprefix("\ufeff").removesuffix("\r"))
        body = [text[k].removesuffix("\r") for k in sorted(text) if k > 1]
        data = [split_line(b) for b in body if b != ""]
        rows.append({
            "file_name": name, "righe_totali": len(text), "righe_dati": len(data),
            "righe_vuote": sum(1 for b in body if b == ""),
            "righe_corte": sum(1 for d in data if len(d) < len(header)),
            "righe_lunghe": sum(1 for d in data if len(d) > len(header)),
            "intestazione_completa": all(c in header for c in RAW_COLUMNS),
        })
    expected = pd.DataFrame(rows).set_index("file_name").sort_index()
    assert got.astype(object).equals(expected[got.columns].astype(object))


def test_etl_replaces_earlier_loads_and_counts_match(spark, folder):
    small = os.path.join(data_root(), "sf0.001")
    first = jobs.etl_job(spark, folder, table="ricarica_etl").count()
    second = jobs.etl_job(spark, small, table="ricarica_etl")
    stored = spark.table("ricarica_etl").count()
    assert stored == second.count() and stored != first
    views = {r.vista: r.numero_righe for r in jobs.catalog.register_views(spark, "ricarica_etl").collect()}
    assert views["analisi_per_reparto"] == spark.table("ricarica_etl").select("reparto").distinct().count()
    assert math.isfinite(float(stored))


def test_etl_cleans_exports_like_a_staged_table(spark):
    """Lines numbered in file and line order give the same clean rows as the load itself."""
    folder = f"{data_root()}/sf0.001"
    stored = jobs.etl_job(spark, folder, table="esportati").toPandas()
    raw = jobs.csv_ingest(spark, folder)
    ordered = raw.withColumn("riga", F.row_number().over(Window.orderBy("file_name", "line_no")).cast("bigint"))
    clean = Cleaning(ordered.drop("file_name", "line_no"), Rules()).clean
    lines = ordered.select("riga", "file_name", "line_no")
    assert diff(stored, clean.join(lines, "riga").select(*stored.columns).toPandas()) == []
