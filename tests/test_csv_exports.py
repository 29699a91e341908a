"""CSV export parsing against a plain-Python reading of the same lines."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest
from staged import data_root
from frames import diff

from staffwise import jobs
from staffwise.rules import NA_TOKENS, RAW_COLUMNS

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def split_line(line: str) -> list[str]:
    """Fields of one line: commas inside double quotes do not split; "" is a quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed, j = True, j + 1
                    break
                buf.append(line[j])
                j += 1
            if closed:
                fields.append("".join(buf))
                k = line.find(",", j)
                if k == -1:
                    return fields
                i = k + 1
                continue
        k = line.find(",", i)
        if k == -1:
            fields.append(line[i:])
            return fields
        fields.append(line[i:k])
        i = k + 1


def typed(value: str | None, column: str):
    if value is None or value == "" or value in NA_TOKENS:
        return None
    if column == "id":
        if not INTEGER.fullmatch(value):
            return None
        number = int(value)
        return number if -(2 ** 63) <= number < 2 ** 63 else None
    if column == "stipendio":
        if not DECIMAL.fullmatch(value):
            return None
        number = float(value)
        return number if math.isfinite(number) else None
    return value


def brute_force_ingest(lines: pd.DataFrame) -> pd.DataFrame:
    out = []
    for name, group in lines.groupby("file_name"):
        rows = dict(zip(group["line_no"], group["line"]))
        header = split_line(rows[1].removeprefix("\ufeff").removesuffix("\r"))
        for line_no in sorted(k for k in rows if k > 1):
            text = rows[line_no].removesuffix("\r")
            if text == "":
                continue
            fields = split_line(text)
            record = {}
            for column in RAW_COLUMNS:
                pos = header.index(column) if column in header else None
                record[column] = typed(fields[pos] if pos is not None and pos < len(fields) else None, column)
            out.append({"file_name": name, "line_no": line_no, **record})
    frame = pd.DataFrame(out, columns=["file_name", "line_no", *RAW_COLUMNS])
    return frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_plain_reading(spark, folder):
    path = os.path.join(data_root(), folder)
    lines = pd.read_parquet(os.path.join(path, "righe_csv.parquet"))
    got = jobs.csv_ingest(spark, path).toPandas()
    assert diff(got, brute_force_ingest(lines)) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_audit_laws(spark, folder):
    path = os.path.join(data_root(), folder)
    audit = jobs.csv_file_audit(spark, path).toPandas().set_index("file_name")
    ingested = jobs.csv_ingest(spark, path).toPandas().groupby("file_name").size()
    assert (audit["righe_totali"] == 1 + audit["righe_vuote"] + audit["righe_dati"]).all()
    assert (audit["righe_dati"] == ingested.reindex(audit.index).fillna(0)).all()
    lines = pd.read_parquet(os.path.join(path, "righe_csv.parquet"))
    assert audit["righe_totali"].sum() == len(lines)


def test_split_line_cases():
    assert split_line('a,"b, ""c""",d') == ["a", 'b, "c"', "d"]
    assert split_line(",a,") == ["", "a", ""]
    assert split_line('"unclosed,x') == ['"unclosed', "x"]
