"""Ready-to-run jobs over a data folder of staged Parquet tables.

Each function takes a Spark session and the folder holding the tables
(``dipendenti_grezzi``, ``righe_csv``, ``movimenti_personale``), reads what
it needs, and returns the result as a DataFrame. Optional keyword arguments
carry the run's clock (``as_of``) or other parameters. Jobs that publish
tables write them in the session's table folder (see
``staffwise.sources.catalog``).
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import with_parsed_timestamp
from staffwise.functions.numbers import with_parsed_decimal
from staffwise.functions.text import has_text
from staffwise.operators import distributions as dist
from staffwise.operators import events as ev
from staffwise.operators import hindsight, payroll, persons, salary_periods, workforce
from staffwise.operators.dependencies import column_dependencies as dependencies
from staffwise.operators import profiling as prof
from staffwise.operators import reconciliation as rec
from staffwise.operators import summaries as summ
from staffwise.operators import trends
from staffwise.operators.validation import (
    age_in_range, negative_salary, nullify_after, require_text, valid_salary,
)
from staffwise.plans.cleaning import Cleaning
from staffwise.plans.etl import run_etl
from staffwise.plans.refresh import refresh_employees
from staffwise.plans.reporting import LONG_SCHEMA, full_run as run_full, report_bundle as bundle
from staffwise.rules import CLEAN_COLUMNS, DEFAULT_AS_OF, RAW_COLUMNS, Rules
from staffwise.session import materialize
from staffwise.sources import catalog
from staffwise.sources.csv_lines import file_audit, ingest_lines
from staffwise.sources.tables import csv_lines, personnel_events, raw_employees

TABLE = "dipendenti"


def _cleaning(spark: SparkSession, folder: str, as_of: _dt.datetime) -> Cleaning:
    return Cleaning(raw_employees(spark, folder), Rules(as_of=as_of))


def _clean(spark: SparkSession, folder: str, as_of: _dt.datetime) -> DataFrame:
    return _cleaning(spark, folder, as_of).clean


# ---------------------------------------------------------------- row checks

def nullify_negative_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row: salary kept if a number >= 0, else null; ``negativo`` flags salaries < 0."""
    s = F.col("stipendio")
    return raw_employees(spark, folder).select("riga", valid_salary(s).alias("stipendio"),
                                               negative_salary(s).alias("negativo"))


def parse_hire_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its hire date parsed to a timestamp (null when it does not parse)."""
    raw = raw_employees(spark, folder).select("riga", "data_assunzione")
    return with_parsed_timestamp(raw, "data_assunzione", "data_assunzione")


def nullify_future_date(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every raw row with hire dates after the clock blanked and flagged."""
    raw = with_parsed_timestamp(raw_employees(spark, folder).select("riga", "data_assunzione"),
                                "data_assunzione", "data_assunzione")
    return nullify_after(raw, "data_assunzione", as_of).select("riga", "data_assunzione", "futura")


def coerce_age(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its age text read as a finite number (null otherwise)."""
    return with_parsed_decimal(raw_employees(spark, folder).select("riga", "eta"), "eta", "eta")


def filter_age_range(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw rows whose numeric age lies in the valid range, with that age."""
    rules = Rules(as_of=as_of)
    raw = with_parsed_decimal(raw_employees(spark, folder).select("riga", "eta"), "eta", "eta")
    return raw.where(age_in_range(F.col("eta"), rules))


def filter_required_strings(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows with a valid age whose name, surname and department all hold text (not trimmed)."""
    rules = Rules(as_of=as_of)
    raw = with_parsed_decimal(raw_employees(spark, folder), "eta", "_age").where(age_in_range(F.col("_age"), rules))
    return require_text(raw, rules.required_text).select("riga", "nome", "cognome", "reparto")


# ---------------------------------------------------------------- cleaning stages

def dedup_keep_first(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Survivors of de-duplication: first row of each group of copies, with the group size."""
    return _cleaning(spark, folder, as_of).survivors.select("riga", "id", "copie")


def duplicate_report(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every row dropped as a copy, next to the row kept in its place."""
    return _cleaning(spark, folder, as_of).duplicates().select("riga", "id", "riga_tenuta", "id_tenuto")


def department_fill_values(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per department the mean salary and median hire date used for filling, plus the global row."""
    return _cleaning(spark, folder, as_of).fills.select(
        "reparto", "stipendio_medio", "data_mediana", "stipendio_mancanti", "date_mancanti"
    )


def _imputed(spark: SparkSession, folder: str, as_of: _dt.datetime) -> DataFrame:
    return _cleaning(spark, folder, as_of).imputed


def impute_group_mean(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Survivors' salaries after the department-mean fill (before the global fallback)."""
    imp = _imputed(spark, folder, as_of)
    return imp.select("riga", "reparto", F.when(F.coalesce(F.col("stipendio_riempito") != "globale", F.lit(True)),
                                                F.col("stipendio")).alias("stipendio"))


def impute_global_mean(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Survivors' salaries after both fills; ``riempito_globale`` marks the global fallback."""
    imp = _imputed(spark, folder, as_of)
    return imp.select("riga", "stipendio",
                      F.coalesce(F.col("stipendio_riempito") == "globale", F.lit(False)).alias("riempito_globale"))


def impute_group_median_date(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Survivors' hire dates after the department-median fill (before the global fallback)."""
    imp = _imputed(spark, folder, as_of)
    return imp.select("riga", "reparto", F.when(F.coalesce(F.col("data_riempita") != "globale", F.lit(True)),
                                                F.col("data_assunzione")).alias("data_assunzione"))


def impute_global_median_date(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Survivors' hire dates after both fills; ``riempito_globale`` marks the global fallback."""
    imp = _imputed(spark, folder, as_of)
    return imp.select("riga", "data_assunzione",
                      F.coalesce(F.col("data_riempita") == "globale", F.lit(False)).alias("riempito_globale"))


def normalize_types(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Survivors with whole-number age and final salary and hire-date types."""
    return _cleaning(spark, folder, as_of).normalized.select("riga", "eta", "stipendio", "data_assunzione")


def clean_employees(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The clean fourteen-column employee table, keyed by load position ``riga``."""
    return _clean(spark, folder, as_of)


def cleaning_audit(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row of the eleven counters of what cleaning changed or removed."""
    return _cleaning(spark, folder, as_of).audit()


def rejected_rows(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine table: each dropped raw row with the first check it failed.

    Written as table ``dipendenti_scartati`` beside the clean table ``dipendenti``.
    """
    c = _cleaning(spark, folder, as_of)
    catalog.write_table(c.clean, TABLE)
    return catalog.write_table(c.rejected(), f"{TABLE}_scartati")


# ---------------------------------------------------------------- derived columns

def _derived(spark: SparkSession, folder: str, as_of: _dt.datetime, *cols: str) -> DataFrame:
    return _clean(spark, folder, as_of).select("riga", *cols)


def years_of_service(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Years of service to the clock, to one decimal."""
    return _derived(spark, folder, as_of, "anni_di_servizio")


def hourly_pay(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hourly pay at 40 hours for 52 weeks, to two decimals."""
    return _derived(spark, folder, as_of, "stipendio_orario")


def age_band(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age band of each clean row."""
    return _cleaning(spark, folder, as_of).staff.select("riga", "fascia_eta")


def salary_band(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Salary band of each clean row."""
    return _derived(spark, folder, as_of, "fascia_stipendio")


def tenure_bonus(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tenure bonus of each clean row."""
    return _derived(spark, folder, as_of, "bonus")


def seniority_band(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seniority band of each clean row."""
    return _derived(spark, folder, as_of, "anzianita")


def salary_vs_department(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pay position of each clean row against its department mean."""
    return _derived(spark, folder, as_of, "reparto", "stipendio", "valutazione_stipendio")


# ---------------------------------------------------------------- summaries

def view_by_department(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headcount, salary statistics, mean tenure and total bonus per department."""
    return summ.view_by_department(_clean(spark, folder, as_of))


def view_by_age_band(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headcount, salary statistics and mean tenure per age band present."""
    return summ.view_by_age_band(_clean(spark, folder, as_of))


def view_by_seniority(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and salary statistics per seniority band present."""
    return summ.view_by_seniority(_clean(spark, folder, as_of))


def report_by_department(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rounded report per department, in name order."""
    return summ.report_by_department(_clean(spark, folder, as_of))


def report_by_age_band(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rounded report for all four age bands."""
    return summ.report_by_age_band(_clean(spark, folder, as_of))


def report_by_seniority(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rounded report for all four seniority bands."""
    return summ.report_by_seniority(_clean(spark, folder, as_of))


def salary_band_distribution(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows per salary band, all three bands, zeros included."""
    return summ.salary_band_distribution(_clean(spark, folder, as_of))


def pay_position_distribution(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows per pay position, largest first."""
    return summ.pay_position_distribution(_clean(spark, folder, as_of))


def department_headcount(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows per department, largest first."""
    return summ.department_headcount(_cleaning(spark, folder, as_of).staff)


def age_band_headcount(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows per age band present, by label."""
    return summ.age_band_headcount(_cleaning(spark, folder, as_of).staff)


def total_headcount(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Number of clean rows."""
    return summ.total_headcount(_cleaning(spark, folder, as_of).staff)


def pay_position_by_department(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Above / within / below counts per department."""
    return summ.pay_position_by_department(_clean(spark, folder, as_of))


def salary_band_ranking(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Salary bands present, largest first, as the overview's two-column table."""
    return summ.salary_band_ranking(_clean(spark, folder, as_of))


def preview_head(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The first five clean rows in load order."""
    return summ.preview(_clean(spark, folder, as_of))


def report_bundle(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headcount, cleaning counters and the five summary tables in long form."""
    c = _cleaning(spark, folder, as_of)
    clean = materialize(c.clean)
    return bundle(clean, c.audit(), c.rules)


# ---------------------------------------------------------------- distributions

def _salaries(spark: SparkSession, folder: str, as_of: _dt.datetime) -> DataFrame:
    """Department and salary of every clean row, stored once for the passes over them."""
    return materialize(_clean(spark, folder, as_of).select("reparto", "stipendio"))


def salary_box_stats(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per department: exact salary quartiles, whiskers and outlier count."""
    return dist.box_stats(_salaries(spark, folder, as_of))


def approx_salary_box_stats(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per department: box statistics from approximate quartiles (mergeable sketch)."""
    return dist.box_stats(_salaries(spark, folder, as_of), exact=False)


def salary_box_outliers(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean rows whose salary lies beyond their department's whiskers."""
    clean = materialize(_clean(spark, folder, as_of))
    return dist.box_outliers(clean, dist.box_stats(clean))


def salary_band_share(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each salary band's share of the banded rows, to one decimal."""
    return dist.shares(_clean(spark, folder, as_of))


def mean_salary_by_age_band(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unrounded mean salary for each of the four age bands."""
    return dist.group_mean_over_bands(_clean(spark, folder, as_of))


def tenure_salary_points(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One scatter point per clean row with a numeric department code."""
    return dist.tenure_salary_points(_clean(spark, folder, as_of))


def salary_histogram(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Twenty equal-width salary bins with counts."""
    return dist.histogram(_salaries(spark, folder, as_of))


# ---------------------------------------------------------------- profiling

def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the raw table."""
    return prof.profile_shape(raw_employees(spark, folder))


def profile_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw departments in order of first appearance."""
    return prof.first_appearance(raw_employees(spark, folder))


def profile_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric age and salary ranges of the raw rows."""
    return prof.numeric_ranges(raw_employees(spark, folder))


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per raw column that has some."""
    return prof.missing_counts(raw_employees(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per raw column."""
    return prof.approx_distinct(raw_employees(spark, folder))


def department_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw department values that differ only in case, white space or Unicode form."""
    return prof.spelling_variants(raw_employees(spark, folder))


# ---------------------------------------------------------------- stored table

def table_overwrite(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    table: str = TABLE) -> DataFrame:
    """Store the clean table under ``table``, replacing it; returns the stored rows."""
    return catalog.write_table(_clean(spark, folder, as_of), table)


def register_views(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                   table: str = TABLE) -> DataFrame:
    """Store the clean table and (re-)create its three summary views; one row per view."""
    catalog.write_table(_clean(spark, folder, as_of), table)
    return materialize(catalog.register_views(spark, table))


def load_row_count(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                   table: str = TABLE) -> DataFrame:
    """Store the clean table and read back how many rows it holds."""
    catalog.write_table(_clean(spark, folder, as_of), table)
    return materialize(catalog.row_count(spark, table))


def select_columns(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                   table: str = TABLE) -> DataFrame:
    """Tenure, salary and department of every stored clean row."""
    stored = catalog.write_table(_clean(spark, folder, as_of), table)
    return stored.select("anni_di_servizio", "stipendio", "reparto")


# ---------------------------------------------------------------- CSV exports

def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw employee rows from the CSV export lines."""
    return ingest_lines(csv_lines(spark, folder))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: line counts, short and long rows, header completeness."""
    return file_audit(csv_lines(spark, folder))


def etl_job(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF,
            table: str = TABLE) -> DataFrame:
    """CSV exports → profile → clean → table ``dipendenti`` with its views; returns the stored rows."""
    result = run_etl(spark, csv_lines(spark, folder), table, Rules(as_of=as_of))
    return result.stored.select(*CLEAN_COLUMNS, "file_name", "line_no")


def full_run(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF,
             table: str = TABLE) -> DataFrame:
    """ETL, then the report and chart tables over the stored table, in long form."""
    result = run_full(spark, csv_lines(spark, folder), table, Rules(as_of=as_of))
    return materialize(result.summary.select(*[c.split()[0] for c in LONG_SCHEMA.split(", ")]))


# ---------------------------------------------------------------- personnel events

def _firsts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.first_deliveries(personnel_events(spark, folder))


def dedup_personnel_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event: its first delivery and the number of deliveries."""
    return _firsts(spark, folder)


def upsert_employee_state(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Merge stamped employee states into the keyed table ``table`` (created if absent).

    Each field keeps its latest-stamped value, so applying the same events
    again leaves the table unchanged. Returns the stored stamped state.
    """
    if spark.catalog.tableExists(table):
        updates = materialize(ev.merge_states(spark.table(table), updates))
    return catalog.write_table(updates, table)


def apply_personnel_events(spark: SparkSession, folder: str, al: _dt.datetime | None = None,
                           table: str | None = None) -> DataFrame:
    """Current state per employee from the event feed, upserted into a table keyed by employee.

    ``table`` names the target to upsert into. By default each folder and
    ``al`` have a table of their own, which later runs over them keep current.
    """
    table = table or f"organico_corrente_{hashlib.sha256(f'{folder}|{al}'.encode()).hexdigest()[:12]}"
    stored = upsert_employee_state(spark, ev.current_state(_firsts_until(spark, folder, al), al), table)
    return ev.finish_state(stored)


def employee_history_intervals(spark: SparkSession, folder: str, table: str = "storico_dipendenti") -> DataFrame:
    """Validity-interval history: state after every event, rewritten as table ``storico_dipendenti``."""
    return catalog.write_table(ev.history_intervals(_firsts(spark, folder)), table)


def _firsts_until(spark: SparkSession, folder: str, al: _dt.datetime | None) -> DataFrame:
    """First deliveries of the events effective up to ``al``.

    Deliveries of one event carry the same content, so the cut on effective
    time runs before de-duplication, right in the scan.
    """
    events = personnel_events(spark, folder)
    if al is not None:
        events = events.where(F.col("valido_dal") <= F.lit(al).cast("timestamp_ntz"))
    return ev.first_deliveries(events)


def headcount_as_of(spark: SparkSession, folder: str, al: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Employed people per department at instant ``al``."""
    return ev.headcount_at(_firsts_until(spark, folder, al), al)


def monthly_movements_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct employees per month, type and department."""
    return ev.monthly_movements(_firsts(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: deliveries, repeats, late and early arrivals, largest delay."""
    events = personnel_events(spark, folder)
    return ev.delivery_report(events, ev.first_deliveries(events))


def validate_hire_events(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hire events checked with the employee-table rules; rejected ones written to a quarantine folder."""
    checked = materialize(ev.check_hires(_firsts(spark, folder), Rules(as_of=as_of)))
    catalog.write_table(checked.where(F.col("motivo").isNotNull()), "assunzioni_scartate")
    return checked


# ---------------------------------------------------------------- trends and reconciliation

def duplicate_id_report(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All raw rows of ids that were reused for a different record."""
    return rec.reused_ids(raw_employees(spark, folder), Rules(as_of=as_of))


def export_event_reconciliation(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Department and salary of each clean row beside the event feed's; mismatches go to table ``differenze_eventi``."""
    state = ev.apply_events(_firsts(spark, folder))
    compared = materialize(rec.reconcile(_cleaning(spark, folder, as_of).survivors, state))
    catalog.write_table(rec.mismatches(compared), "differenze_eventi")
    return compared


def salary_trend_by_department(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly mean salary per department from the event feed, beside the exported mean."""
    return trends.salary_trend(_firsts(spark, folder), view_by_department(spark, folder, as_of), as_of)


def hire_cohort_retention(spark: SparkSession, folder: str, al: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each month's new hires, how many are employed after each further month."""
    return trends.cohort_retention(_firsts(spark, folder), al)


# ---------------------------------------------------------------- employee table and event feed together

def refresh_employee_table(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF, table: str = TABLE) -> DataFrame:
    """The clean employee table brought up to date with the personnel events.

    Replaces table ``dipendenti`` and its summary views. Employees whose events
    could not be applied, because several rows share their id, go to table
    ``movimenti_da_rivedere``.
    """
    run = _cleaning(spark, folder, as_of)
    refreshed = refresh_employees(run.survivors, _firsts_until(spark, folder, as_of), run.rules)
    catalog.write_table(refreshed.review, "movimenti_da_rivedere")
    stored = catalog.write_table(refreshed.clean, table)
    catalog.register_views(spark, table)
    return stored


# ---------------------------------------------------------------- records of one person

def consolidate_person_records(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per person found behind the raw records; which record belongs to whom goes to table ``persona_per_riga``."""
    named = require_text(raw_employees(spark, folder), ("nome", "cognome"))
    dated = nullify_after(with_parsed_timestamp(named, "data_assunzione", "data_assunzione"), "data_assunzione", as_of)
    known = with_parsed_decimal(dated, "eta", "eta").withColumns({
        "stipendio": valid_salary(F.col("stipendio")), "reparto": F.when(has_text(F.col("reparto")), F.col("reparto"))})
    records = materialize(persons.person_of_each_record(known.drop("futura")))
    catalog.write_table(records.select("riga", "persona"), "persona_per_riga")
    return persons.consolidated(records)


def fuzzy_name_duplicates(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pairs of clean records with the same id or hire day whose names are one or two typing errors apart."""
    return persons.misspelled_pairs(_cleaning(spark, folder, as_of).survivors)


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which raw columns, alone or together, determine another one, and how many rows break the rule."""
    return dependencies(raw_employees(spark, folder), list(RAW_COLUMNS))


# ---------------------------------------------------------------- history analyses

def _history_until(spark: SparkSession, folder: str, al: _dt.datetime) -> DataFrame:
    return ev.history_intervals(_firsts_until(spark, folder, al))


def payroll_cost_by_month(spark: SparkSession, folder: str, al: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly payroll cost per department, each salary counted for the time it was in force."""
    return payroll.payroll_by_month(_history_until(spark, folder, al), al)


def state_as_known_at(spark: SparkSession, folder: str, al: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For every past month-end, the employees whose state late events have changed since."""
    return hindsight.changed_in_hindsight(_firsts_until(spark, folder, al), al)


def tenure_survival_by_department(spark: SparkSession, folder: str, al: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated share of new hires still employed after any number of days, per department of hire."""
    return workforce.tenure_survival(_firsts_until(spark, folder, al), al)


def peak_headcount_by_department(spark: SparkSession, folder: str, al: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Highest headcount that each department and the company ever reached, when, and for how long."""
    return workforce.peak_headcount(_history_until(spark, folder, al), al)


def salary_percentiles_by_period(spark: SparkSession, folder: str, table: str = "stipendi_per_mese") -> DataFrame:
    """Percentiles of newly set salaries per month, quarter, year and in all, from summaries stored in ``table``."""
    firsts = materialize(_firsts(spark, folder))
    sketches = catalog.write_table(salary_periods.monthly_salary_sketches(firsts, ev.history_intervals(firsts)), table)
    return salary_periods.salary_percentiles(sketches)
