"""The cleaning rules on small hand-made inputs, edge by edge.

All names, ages, salaries and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffwise.operators import distributions as dist
from staffwise.operators import summaries as summ
from staffwise.plans.cleaning import Cleaning
from staffwise.rules import Rules
from staffwise.sources import catalog

RAW = "id BIGINT, nome STRING, cognome STRING, eta STRING, stipendio DOUBLE, data_assunzione STRING, reparto STRING, riga BIGINT"
AS_OF = dt.datetime(2025, 1, 1, 12, 0)
RULES = Rules(as_of=AS_OF)

# A small export exercising every cleaning rule and every band edge (made-up people).
GOLDEN_CSV = """id,nome,cognome,eta,stipendio,data_assunzione,reparto
1,Ada,Neri,29,39999,2023-01-20,IT
2,Bea,Riva,30,40000,2023-01-19,IT
3,Ciro,Sala,40,50000,2020-01-20,IT
4,Dino,Tosi,50,41860,2017-01-19,HR
5,Eva,Ugo,16,0,2024-12-31,HR
6,Fabio,Valli,70,-100,2030-01-01,HR
7,Fabio,Valli,70,-200,not-a-date,HR
8,Gaia,Zani,29.9,,,Legal
9,Ada,Neri,29,39999,2023-01-20,IT
10,Ivo,Bassi,15,-5,2020-01-01,IT
11,Lia,Conti,70.5,45000,2020-01-01,IT
12,Max,Donati,abc,45000,2020-01-01,IT
13,"   ",Elia,35,45000,2020-01-01,
14,Nora,NA,35,45000,2020-01-01,IT
15,Olga,Fini,35,45000,2020-01-01,
,Pia,Galli,45,60000,2010-06-15," IT"
"""

# id, dept, age, salary, hire, years, hourly, age band, salary band, bonus, seniority, pay position
GOLDEN_CLEAN = [
    (1, "IT", 29, 39999.0, dt.datetime(2023, 1, 20), 1.9, 19.23, "20-30", "Basso", 500, "Junior", "Nella Media"),
    (2, "IT", 30, 40000.0, dt.datetime(2023, 1, 19), 2.0, 19.23, "31-40", "Medio", 1000, "Mid", "Nella Media"),
    (3, "IT", 40, 50000.0, dt.datetime(2020, 1, 20), 5.0, 24.04, "41-50", "Alto", 2000, "Senior", "Sopra Media"),
    (4, "HR", 50, 41860.0, dt.datetime(2017, 1, 19), 8.0, 20.12, "50+", "Medio", 2000, "Expert", "Sopra Media"),
    (5, "HR", 16, 0.0, dt.datetime(2024, 12, 31), 0.0, 0.0, "20-30", "Basso", 500, "Junior", "Sotto Media"),
    (6, "HR", 70, 20930.0, dt.datetime(2021, 1, 9, 12), 4.0, 10.06, "50+", "Basso", 1000, "Mid", "Nella Media"),
    (8, "Legal", 29, 231859 / 6, dt.datetime(2021, 7, 20, 12), 3.5, 18.58, "20-30", "Basso", 1000, "Mid",
     "Nella Media"),
    (None, " IT", 45, 60000.0, dt.datetime(2010, 6, 15), 14.5, 28.85, "41-50", "Alto", 2000, "Expert", "Nella Media"),
]

GOLDEN_AUDIT = {
    "initial_rows": 16, "rows_after_validation_and_cleaning": 8, "negative_salaries_handled": 3,
    "future_hire_dates_handled": 1, "invalid_ages_removed": 3, "invalid_names_removed": 1,
    "invalid_surnames_removed": 1, "invalid_departments_removed": 1, "missing_stipendio_imputed_total": 2,
    "missing_data_assunzione_imputed_total": 2, "duplicati_rimossi": 2,
}


def lines_frame(spark, text: str, name: str = "export.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def raw_frame(spark, rows):
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)], RAW)


def test_empty_input_gives_zero_counters_and_padded_reports(spark):
    c = Cleaning(spark.createDataFrame([], RAW), RULES)
    assert c.clean.count() == 0
    assert set(c.audit().first().asDict().values()) == {0}
    assert [r.numero_dipendenti for r in summ.report_by_age_band(c.clean).collect()] == [0, 0, 0, 0]
    assert [r.numero_dipendenti for r in summ.report_by_seniority(c.clean).collect()] == [0, 0, 0, 0]
    assert [r.numero_dipendenti for r in summ.salary_band_distribution(c.clean).collect()] == [0, 0, 0]
    assert dist.histogram(c.clean).count() == 0
    assert dist.shares(c.clean).count() == 0


def test_no_known_salary_leaves_salary_columns_empty(spark):
    rows = [(1, "A", "B", "30", None, "2020-01-01", "X"), (2, "C", "D", "40", float("nan"), "2021-01-01", "Y")]
    c = Cleaning(raw_frame(spark, rows), RULES)
    out = c.clean.collect()
    assert all(r.stipendio is None and r.stipendio_orario is None and r.fascia_stipendio is None for r in out)
    assert {r.valutazione_stipendio for r in out} == {"Nella Media"}
    assert c.audit().first().missing_stipendio_imputed_total == 2


def test_no_known_date_gives_default_bonus_and_null_seniority(spark):
    rows = [(1, "A", "B", "30", 1000.0, None, "X"), (2, "C", "D", "40", 2000.0, "2099-01-01", "X")]
    c = Cleaning(raw_frame(spark, rows), RULES)
    out = c.clean.collect()
    assert all(r.anni_di_servizio is None and r.anzianita is None and r.bonus == 2000 for r in out)
    view = summ.view_by_seniority(c.clean).collect()
    assert len(view) == 1 and view[0].anzianita is None
    assert [r.numero_dipendenti for r in summ.report_by_seniority(c.clean).collect()] == [0, 0, 0, 0]


def test_first_copy_in_load_order_survives(spark):
    rows = [(9, "A", "B", "30", 1000.0, "2020-01-01", "X"), (2, "A", "B", "30", 1000.0, "2020-01-01", "X")]
    out = Cleaning(raw_frame(spark, rows), RULES).survivors.collect()
    assert [(r.id, r.riga, r.copie) for r in out] == [(9, 1, 2)]


def test_copies_differing_only_in_bad_values_are_copies(spark):
    rows = [(1, "A", "B", "30", -1.0, "2099-01-01", "X"), (2, "A", "B", "30", -7.0, "31/12/2019", "X")]
    assert Cleaning(raw_frame(spark, rows), RULES).survivors.count() == 1


def test_fractional_ages_are_different_rows_and_truncate(spark):
    rows = [(1, "A", "B", "29.2", 1000.0, "2020-01-01", "X"), (2, "A", "B", "29.9", 1000.0, "2020-01-01", "X")]
    out = Cleaning(raw_frame(spark, rows), RULES).clean.collect()
    assert sorted(r.eta for r in out) == [29, 29]


def test_missing_required_column_fails_before_running(spark):
    df = raw_frame(spark, [(1, "A", "B", "30", 1000.0, "2020-01-01", "X")])
    with pytest.raises(ValueError):
        Cleaning(df.drop("stipendio"), RULES)
    assert Cleaning(df.drop("nome"), RULES).clean.count() == 1


def test_hourly_pay_rounds_half_to_even_after_scaling(spark):
    rows = [(1, "A", "B", "30", 30357.60, "2020-01-01", "X"), (2, "C", "D", "30", 30503.20, "2020-01-01", "X"),
            (3, "E", "F", "30", 41860.0, "2020-01-01", "X")]
    out = {r.id: r.stipendio_orario for r in Cleaning(raw_frame(spark, rows), RULES).clean.collect()}
    assert out == {1: 14.6, 2: 14.66, 3: 20.12}


def test_age_text_forms(spark):
    ages = [" 35 ", "3e1", "35d", "NaN", "inf", "\t40", "16.0", "15.9", "70", "70.5", ""]
    rows = [(i, f"N{i}", "S", a, 1000.0 + i, "2020-01-01", "X") for i, a in enumerate(ages)]
    out = {r.id: r.eta for r in Cleaning(raw_frame(spark, rows), RULES).clean.collect()}
    assert out == {0: 35, 1: 30, 5: 40, 6: 16, 8: 70}


def test_hire_date_on_the_clock_is_kept_with_zero_years(spark):
    rows = [(1, "A", "B", "30", 1000.0, "2025-01-01 12:00", "X"), (2, "C", "D", "30", 1000.0, "2025-01-01 12:00:01", "X")]
    c = Cleaning(raw_frame(spark, rows), RULES)
    out = {r.id: (r.data_assunzione, r.anni_di_servizio) for r in c.clean.collect()}
    assert out[1] == (dt.datetime(2025, 1, 1, 12, 0), 0.0)
    assert c.audit().first().future_hire_dates_handled == 1


def test_date_forms(spark):
    texts = ["2020-1-5", " 2020-01-05T08:30 ", "2020-01-05 08:30:15.25", "31/12/2019", "2021-02-30",
             "2020-01-05 24:00", "oggi", "", None, "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    from staffwise.functions.dates import parse_timestamp
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 5, 8, 30), dt.datetime(2020, 1, 5, 8, 30, 15, 250000),
                   None, None, None, None, None, None, dt.datetime(2024, 2, 29)]


@pytest.mark.parametrize("blank", ["\t", "\u00a0", "\u3000", "   ", ""])
def test_blank_names_are_dropped(spark, blank):
    rows = [(1, blank, "B", "30", 1000.0, "2020-01-01", "X"), (2, "NA", "null", "30", 1000.0, "2020-01-01", "X"),
            (3, "\u200b", "B", "30", 1000.0, "2020-01-01", "X")]
    c = Cleaning(raw_frame(spark, rows), RULES)
    assert sorted(r.id for r in c.clean.collect()) == [2, 3]
    assert c.audit().first().invalid_names_removed == 1


def test_text_is_not_trimmed(spark):
    rows = [(1, " Ada ", "B", "30", 1000.0, "2020-01-01", "IT"), (2, "Ada", "B", "30", 1000.0, "2020-01-01", " IT")]
    out = {r.id: (r.nome, r.reparto) for r in Cleaning(raw_frame(spark, rows), RULES).clean.collect()}
    assert out == {1: (" Ada ", "IT"), 2: ("Ada", " IT")}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in range(0, 20001, 1000)], "stipendio DOUBLE")
    counts = [r.conteggio for r in dist.histogram(df).collect()]
    assert counts == [1] * 19 + [2]
    const = dist.histogram(spark.createDataFrame([(5.0,), (5.0,)], "stipendio DOUBLE")).collect()
    assert const[0].inizio == 4.5 and const[-1].fine == 5.5
    assert [r.bin for r in const if r.conteggio] == [10]


@pytest.mark.parametrize("values,expected", [
    ([10, 20, 30, 40, 50, 200], (22.5, 35.0, 47.5, 10.0, 50.0, 1)),
    ([0, 0, 0, 100], (0.0, 0.0, 25.0, 0.0, 25.0, 1)),
    ([7], (7.0, 7.0, 7.0, 7.0, 7.0, 0)),
])
def test_box_stats(spark, values, expected):
    df = spark.createDataFrame([("X", float(v)) for v in values], "reparto STRING, stipendio DOUBLE")
    for exact in (True, False):
        r = dist.box_stats(df, exact=exact).first()
        got = (r.q1, r.mediana, r.q3, r.baffo_inferiore, r.baffo_superiore, r.numero_outlier)
        if exact:
            assert got == expected
        assert r.numero == len(values)


def test_reload_replaces_table_and_views(spark):
    first = raw_frame(spark, [(1, "A", "B", "30", 1000.0, "2020-01-01", "X"), (2, "C", "D", "40", 2000.0, "2020-01-01", "Y")])
    second = raw_frame(spark, [(3, "E", "F", "50", 3000.0, "2020-01-01", "Z")])
    for raw in (first, second):
        catalog.write_table(Cleaning(raw, RULES).clean, "ricarica")
        catalog.register_views(spark, "ricarica")
    assert [r.id for r in spark.table("ricarica").collect()] == [3]
    assert [r.reparto for r in spark.table("analisi_per_reparto").collect()] == ["Z"]
    assert catalog.row_count(spark, "ricarica").first().numero_righe == 1
