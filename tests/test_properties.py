"""Laws of the cleaning job on random dirty tables (values drawn from made-up pools)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from staged import duck_over_frames
from frames import diff
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staffwise.plans.cleaning import Cleaning
from staffwise.rules import Rules
from staffwise.statements import statement

AS_OF = dt.datetime(2025, 1, 1)
RULES = Rules(as_of=AS_OF)
RAW = ("id BIGINT, nome STRING, cognome STRING, eta STRING, stipendio DOUBLE, data_assunzione STRING, "
       "reparto STRING, riga BIGINT")

names = st.sampled_from(["Ada", "Bea", " Ada", "ada", "", "  ", "\t", " ", "NA", None])
ages = st.sampled_from(["30", "29.9", "29.2", " 35 ", "3e1", "15", "16.0", "70", "70.5", "abc", "NaN", "inf",
                        "35d", "", None, "-5", "45"])
salaries = st.sampled_from([None, float("nan"), -100.0, -0.0, 0.0, 39999.0, 40000.0, 50000.0, 41860.0, 30357.6,
                            1e6, 45000.5])
dates = st.sampled_from(["2020-01-01", "2020-1-5", "2021-02-30", "2030-01-01", "2024-06-30 12:00", "31/12/2019",
                         None, "", "2019-07-01T08:30:15.5", "2024-12-31 23:59:59"])
departments = st.sampled_from(["IT", " IT", "HR", "", None, "Legal", "it"])
record = st.tuples(st.one_of(st.none(), st.integers(1, 40)), names, names, ages, salaries, dates, departments)


@st.composite
def tables(draw):
    rows = draw(st.lists(record, min_size=0, max_size=25))
    copies = draw(st.lists(st.integers(0, 100), max_size=8))
    for i in copies:
        if rows:
            base = rows[i % len(rows)]
            rows.append((draw(st.one_of(st.none(), st.integers(1, 40))), *base[1:]))
    order = draw(st.permutations(list(range(len(rows)))))
    return [(*rows[k], riga) for riga, k in enumerate(order, start=1)]


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(tables())
def test_clean_matches_row_by_row_sql(spark, rows):
    raw = spark.createDataFrame(rows, RAW)
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RAW.split(", ")])
    expected = duck_over_frames(dipendenti_grezzi=frame).execute(statement("clean_employees", as_of=AS_OF)).df()
    assert diff(Cleaning(raw, RULES).clean.toPandas(), expected) == []


@SETTINGS
@given(tables())
def test_rows_are_accounted_for_and_partitioning_does_not_matter(spark, rows):
    raw = spark.createDataFrame(rows, RAW)
    one = Cleaning(raw.coalesce(1), RULES)
    many = Cleaning(raw.repartition(5), RULES)
    audit = one.audit().first()
    removed = (audit.invalid_ages_removed + audit.invalid_names_removed + audit.invalid_surnames_removed
               + audit.invalid_departments_removed + audit.duplicati_rimossi)
    assert audit.initial_rows == audit.rows_after_validation_and_cleaning + removed
    assert one.rejected().count() == removed
    assert diff(one.clean.toPandas(), many.clean.toPandas()) == []
    known = {r.riga: r.stipendio for r in one.survivors.collect() if r.stipendio is not None}
    assert all(known[r.riga] == r.stipendio for r in one.clean.collect() if r.riga in known)
