"""Records of one person, misspelled names and column dependencies against plain Python over made-up rows."""

from __future__ import annotations

import os
import random
import unicodedata
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from staged import data_root

from staffwise import jobs
from staffwise.operators import dependencies, persons
from staffwise.operators.dependencies import column_dependencies
from staffwise.operators.persons import misspelled_pairs

RAW = "id BIGINT, nome STRING, cognome STRING, eta STRING, stipendio DOUBLE, data_assunzione STRING, reparto STRING, riga BIGINT"


def errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def made_up(count, seed):
    """Invented employees with few names, ids and days, so that many of them meet."""
    choose = random.Random(seed)
    rows = []
    for riga in range(count):
        surname = choose.choice(["Rossi", "Rosi", "Russo", "Dell'Acqua", "dell'acqua ", "Delacqua", "Po", "P", "Nicolò", "Nicolò", "Abcdefghijklmn", "bcdefghijklmno", "A" * 300])
        name = choose.choice(["Ada", "ADA", " Ada", "Ida", "Adamo", "Li", "L", "Anna  Maria", "Anna Maria", "AnnaMaria"])
        day = choose.choice([None, "boh", "2020-01-05", "2020-1-5 08:30", "2020-01-06", "2099-01-01"])
        rows.append((choose.choice([None, *range(12)]), name, surname, choose.choice(["30", " 30", "x", None]), choose.choice([None, -1.0, 5.0, 6.0]), day, choose.choice(["IT", "it ", " ", None]), riga * 2))
    return rows


@pytest.mark.parametrize("tolerance", [0.0, 0.05, 0.3])
def test_dependencies_equal_a_plain_search(spark, tolerance):
    choose = random.Random(3)
    columns = ["a", "b", "c", "d"]
    rows = []
    for _ in range(200):
        a = choose.choice([None, 1, 2, 3, 4])
        rows.append((a, choose.choice([0.5, float("nan"), None]), f"{a}" if choose.random() > 0.03 else "odd", "x" if choose.random() > 0.2 else choose.choice("yz")))
    expected, minimal = {}, {c: [] for c in columns}
    for size in range(4):
        for target in columns:
            for chosen in combinations([c for c in columns if c != target], size):
                if any(set(m) <= set(chosen) for m in minimal[target]):
                    continue
                groups: dict = {}
                for r in rows:
                    values = dict(zip(columns, map(str, r)))
                    groups.setdefault(tuple(values[c] for c in chosen), []).append(values[target])
                broken = sum(len(g) - max(map(g.count, g)) for g in groups.values())
                if broken <= tolerance * len(rows):
                    expected[target, ",".join(chosen)] = (broken, sum(len(g) for g in groups.values() if len(g) > 1))
                    minimal[target] += [chosen]
    df = spark.createDataFrame(rows, "a INT, b DOUBLE, c STRING, d STRING")
    assert {(r.colonna, r.determinanti): (r.eccezioni, r.righe_ripetute) for r in column_dependencies(df, columns, tolerance).collect()} == expected
    assert column_dependencies(df.limit(0), columns).count() == 0


def test_percentiles_stay_within_their_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = jobs.salary_percentiles_by_period(spark, folder).collect()
    events = {r.evento_id: r for r in jobs.dedup_personnel_events(spark, folder).collect()}
    groups: dict = {}
    for r in jobs.employee_history_intervals(spark, folder).collect():
        e = events[r.evento_id]
        if e.tipo in ("ASSUNZIONE", "VARIAZIONE_STIPENDIO") and e.stipendio is not None and e.stipendio >= 0:
            month = e.valido_dal.date().replace(day=1)
            for period in (("mese", month), ("trimestre", month.replace(month=(month.month - 1) // 3 * 3 + 1)), ("anno", month.replace(month=1)), ("totale", None)):
                for place in ((r.reparto, False), (None, True)):
                    groups.setdefault((*period, *place), []).append(e.stipendio)
    assert {(r.periodo, r.inizio, r.reparto, r.azienda): r.numero for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        values = sorted(groups[r.periodo, r.inizio, r.reparto, r.azienda])
        for share in (10, 25, 50, 75, 90):
            wanted, value = (len(values) - 1) * share / 100, r[f"p{share}"]
            ranks = [k for k, v in enumerate(values) if v == value]
            assert min(abs(k - wanted) for k in ranks) <= max(0.01 * len(values), 1)


def test_near_names_of_a_common_day_are_found_block_by_block(spark, monkeypatch):
    rows = [(k, "Anna" if k % 3 else "Ana", f"Rossi{'abcdefgh'[k % 8]}", 30.0, 1.0, "x", k) for k in range(60)]
    records = spark.createDataFrame(rows, "id BIGINT, nome STRING, cognome STRING, eta DOUBLE, stipendio DOUBLE, reparto STRING, riga BIGINT")
    records = records.withColumn("data_assunzione", F.lit("2020-01-01").cast("timestamp_ntz"))
    expected = sorted((a[6], b[6]) for a, b in combinations(rows, 2) if 1 <= errors(a[1].lower(), b[1].lower()) + errors(a[2].lower(), b[2].lower()) <= 2)
    monkeypatch.setattr(persons, "BLOCK_ROWS", 7)
    assert sorted((r.riga_a, r.riga_b) for r in misspelled_pairs(records).collect()) == expected


def test_near_names_exchange_records_and_not_what_names_leave(spark):
    records = spark.range(2000).select("id", F.lit("Anna").alias("nome"), F.concat(F.lit("Rossi"), "id").alias("cognome"), F.lit(30.0).alias("eta"), F.lit(1.0).alias("stipendio"),
                                       F.lit("x").alias("reparto"), F.col("id").alias("riga"), F.lit(None).cast("timestamp_ntz").alias("data_assunzione"))
    plan = misspelled_pairs(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan


@pytest.mark.parametrize("tolerance", [0.0, 0.01, 0.05])
def test_dependencies_of_a_large_table_equal_those_counted_at_once(spark, monkeypatch, tolerance):
    n = F.col("id")
    rows = spark.range(3000).select((n % 1500).alias("a"), (n % 7).alias("b"), F.when(n % 40 == 0, -1).otherwise(n % 7).alias("c"), (n % 11 / 2).alias("d"))
    at_once = {tuple(r) for r in dependencies.column_dependencies(rows, rows.columns, tolerance).collect()}
    parts, counted = [], dependencies._exceptions
    monkeypatch.setattr(dependencies, "PART_FROM_ROWS", 100)
    monkeypatch.setattr(dependencies, "TASK_ROWS", 500)
    monkeypatch.setattr(dependencies, "_exceptions", lambda table, names, rules, part, total: parts.append((part, len(rules))) or counted(table, names, rules, part, total))
    assert {tuple(r) for r in dependencies.column_dependencies(rows, rows.columns, tolerance).collect()} == at_once != set()
    # Most rules are refuted by some of the rows.
    assert sum(k for part, k in parts if part == "all") < sum(k for part, k in parts if part == "rows")


def test_only_records_of_the_same_person_are_merged(spark):
    rows = [(1, "Anna", "Rossi", 1), (1, "ANNA", "Rossi", 2), (2, "Anna", "Rossi", 3), (None, "Ugo", "Neri", 4)]
    records = spark.createDataFrame(rows, "id BIGINT, nome STRING, cognome STRING, riga BIGINT").selectExpr(
        "*", "30.0D AS eta", "1.0D AS stipendio", "CAST(NULL AS TIMESTAMP_NTZ) AS data_assunzione", "'x' AS reparto")
    found = persons.person_of_each_record(records)
    assert {r.riga: (r.persona, r.collegato) for r in found.collect()} == {1: (1, True), 2: (1, True), 3: (3, False), 4: (4, False)}
    assert {(r.persona, r.numero_record, r.nome) for r in persons.consolidated(found).collect()} == {(1, 2, "Anna"), (3, 1, "Anna"), (4, 1, "Ugo")}
