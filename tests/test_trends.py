"""Monthly series and reconciliation against a month-by-month replay of the events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from test_events import EVENTS, SCHEMA

from staffwise.operators import events as ev
from staffwise.operators import trends
from staffwise.operators.reconciliation import mismatches, reconcile, reused_ids
from staffwise.rules import Rules

AS_OF = dt.datetime(2024, 5, 10)
MONTHS = [dt.datetime(2024, m, 1) for m in range(1, 6)]


def replayed(firsts):
    """(month, employee state) with the state taken anew for the events before each month's end."""
    return [(start.date(), row) for start, end in zip(MONTHS, MONTHS[1:])
            for row in ev.apply_events(firsts.where(F.col("valido_dal") < F.lit(end))).collect()]


def test_salary_trend_equals_a_replay(spark):
    firsts = ev.first_deliveries(spark.createDataFrame(EVENTS, SCHEMA))
    expected: dict = {}
    for month, row in replayed(firsts):
        if row.in_forza:
            expected.setdefault((month, row.reparto), []).append(row.stipendio)
    exported = spark.createDataFrame([("IT", 5.0), (None, 7.0)], "reparto STRING, stipendio_medio DOUBLE")
    got = {(r.mese, r.reparto): r for r in trends.salary_trend(firsts, exported, AS_OF).collect()}
    assert got.keys() == expected.keys()
    for key, salaries in expected.items():
        known = [s for s in salaries if s is not None]
        row = got[key]
        assert (row.dipendenti, row.con_stipendio) == (len(salaries), len(known))
        assert row.stipendio_medio == (sum(known) / len(known) if known else None)
        assert row.stipendio_medio_export == {"IT": 5.0, None: 7.0}.get(key[1])


def test_cohort_retention_equals_a_replay(spark):
    firsts = ev.first_deliveries(spark.createDataFrame(EVENTS, SCHEMA))
    hired: dict = {}
    for e in EVENTS:
        if e[2] == ev.HIRE:
            hired[e[1]] = min(hired.get(e[1], e[3]), e[3])
    expected: dict = {}
    for month, row in replayed(firsts):
        if row.dipendente_id in hired and hired[row.dipendente_id].date().replace(day=1) <= month:
            cohort = hired[row.dipendente_id].date().replace(day=1)
            there = expected.setdefault((cohort, month.month - cohort.month), [0, 0])
            there[0] += 1
            there[1] += row.in_forza
    got = {(r.coorte, r.mesi): [r.assunti, r.in_forza] for r in trends.cohort_retention(firsts, AS_OF).collect()}
    assert got == expected


def test_reused_ids(spark):
    # Made-up export: id 1 names two people, id 2 has copies only, id 3 one name with two salaries.
    rows = [(1, "Ada", "Neri", "30", 10.0, None, "IT", 1), (1, "Bea", "Riva", "31", 20.0, None, "IT", 2), (1, "Ada", "Neri", " 30", 10.0, None, "IT", 3),
            (2, "Cia", "Bo", "40", -1.0, None, "HR", 4), (2, "Cia", "Bo", "40", None, None, "HR", 5),
            (3, "Eva", "Po", "50", 1.0, None, "HR", 6), (3, "EVA ", "Po", "50", 2.0, None, "HR", 7), (None, "X", "Y", "50", 2.0, None, "HR", 8)]
    raw = spark.createDataFrame(rows, "id BIGINT, nome STRING, cognome STRING, eta STRING, stipendio DOUBLE, data_assunzione STRING, reparto STRING, riga BIGINT")
    got = {r.riga: (r.id, r.eta, r.numero_record, r.record_distinti, r.persone) for r in reused_ids(raw, Rules()).collect()}
    assert got == {1: (1, "30", 1, 2, 2), 2: (1, "31", 2, 2, 2), 3: (1, " 30", 1, 2, 2), 6: (3, "50", 1, 2, 1), 7: (3, "50", 2, 2, 1)}


def test_reconciliation(spark):
    exported = spark.createDataFrame([(1, 10, "it ", 5.0), (2, 10, "HR", None), (3, 99, "IT", 1.0), (4, None, "IT", 1.0)], "riga BIGINT, id BIGINT, reparto STRING, stipendio DOUBLE")
    state = spark.createDataFrame([(10, "IT", 5.0)], "dipendente_id BIGINT, reparto STRING, stipendio DOUBLE")
    compared = reconcile(exported, state)
    assert {r.riga: (r.righe_id, r.reparto_uguale, r.stipendio_uguale) for r in compared.collect()} == {1: (2, True, True), 2: (2, False, None)}
    assert [r.riga for r in mismatches(compared).collect()] == [2]
