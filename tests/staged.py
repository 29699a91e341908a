"""The staged test tables, for Spark and for DuckDB."""

from __future__ import annotations

import os

import duckdb

OWN_TABLES = ("dipendenti_grezzi", "righe_csv", "movimenti_personale")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the staged tables of ``folder`` registered as views under their names."""
    con = duckdb.connect()
    for t in OWN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_over_frames(**tables) -> duckdb.DuckDBPyConnection:
    """DuckDB with the given pandas frames registered as tables."""
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(f"_{name}_frame", frame)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}_frame")
    return con
