"""The cleaning job: raw employee records to the clean fourteen-column table.

Physical shape of the job, whatever the input size:

* the scan stage applies every row check (salary, date, age, text) as fused
  built-in expressions;
* one hash aggregate on the copy key, combined map-side, de-duplicates; its
  output (one row per surviving record, and one per reason for the rejected
  ones, with their counts) is materialised because the audit and four later
  steps read it;
* the fill values and the department means after imputation are
  aggregated into tables of one row per department, which are broadcast back
  after a size check.

So full rows cross the network once, at the de-duplication shuffle.
Everything else moves partial aggregates or small lookup tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.bands import band
from staffwise.operators.dedup import COPY_KEY, copies_with_survivor, keep_first
from staffwise.operators.features import add_derived, normalize_types, pay_position
from staffwise.operators.imputation import fill_values, impute
from staffwise.operators.validation import (
    REASON_AGE, REASON_DEPARTMENT, REASON_DUPLICATE, REASON_NAME, REASON_SURNAME, check_rows,
)
from staffwise.rules import CLEAN_COLUMNS, RAW_COLUMNS, Rules
from staffwise.session import materialize

AUDIT_COLUMNS = (
    "initial_rows", "rows_after_validation_and_cleaning", "negative_salaries_handled",
    "future_hire_dates_handled", "invalid_ages_removed", "invalid_names_removed",
    "invalid_surnames_removed", "invalid_departments_removed",
    "missing_stipendio_imputed_total", "missing_data_assunzione_imputed_total", "duplicati_rimossi",
)

GROUP_KEY = ("motivo", *COPY_KEY)

REQUIRED_COLUMNS = ("eta", "stipendio", "data_assunzione", "reparto")


def copy_groups(checked: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows tagged by ``check_rows`` as groups of copies, each with its first row in load order.

    Rows that fail a check form one group per reason. So the groups also hold all
    that the cleaning counters need, and the raw rows are read once.
    """
    rows = checked.select("motivo", "negativo", "futura", "id", *order_cols, *_group_key())
    return keep_first(rows, GROUP_KEY, order_cols, ("id",), flags=("negativo", "futura"))


def _group_key() -> list[Column]:
    return [F.when(F.col("motivo").isNull(), F.col(c)).alias(c) for c in COPY_KEY]


def groups_of_one(checked: DataFrame) -> DataFrame:
    """Rows tagged by ``check_rows``, each as a group by itself, for ``merge_copy_groups`` to merge."""
    flags = [F.col(c).cast("bigint").alias(c) for c in ("negativo", "futura")]
    return checked.select("motivo", *_group_key(), "riga", "id", F.lit(1).cast("bigint").alias("copie"), *flags)


def merge_copy_groups(groups: DataFrame) -> DataFrame:
    """Groups of copies from several parts of the input, each found once (first row wins, counts add up)."""
    counts = [F.sum(c).alias(c) for c in ("copie", "negativo", "futura")]
    return groups.groupBy(*GROUP_KEY).agg(F.min("riga").alias("riga"), F.min_by("id", "riga").alias("id"), *counts)


class Cleaning:
    """One cleaning run over a raw table; every stage is built once, lazily.

    ``order_cols`` give the load order that decides which copy survives
    (``riga`` for staged tables; file name and line number for CSV exports).
    ``skip_text_checks`` optionally maps ``nome`` / ``cognome`` to a boolean
    column that is true for rows whose export lacked that column.
    """

    def __init__(
        self,
        raw: DataFrame,
        rules: Rules | None = None,
        order_cols: tuple[str, ...] = ("riga",),
        skip_text_checks: dict[str, Column] | None = None,
    ) -> None:
        missing = [c for c in REQUIRED_COLUMNS + ("id",) if c not in raw.columns]
        if missing:
            raise ValueError(f"raw table lacks required column(s): {', '.join(missing)}")
        self.rules = rules or Rules()
        self.order_cols = list(order_cols)
        for c in ("nome", "cognome"):
            if c not in raw.columns:
                raw = raw.withColumn(c, F.lit(None).cast("string"))
                skip_text_checks = {**(skip_text_checks or {}), c: F.lit(True)}
        self.skip_text_checks = skip_text_checks
        keep = [*RAW_COLUMNS, *self.order_cols]
        self.raw = raw.select(*keep, *[c for c in raw.columns if c.startswith("_has_")])

    @classmethod
    def from_survivors(
        cls, survivors: DataFrame, rules: Rules | None = None, order_cols: tuple[str, ...] = ("riga",)
    ) -> "Cleaning":
        """Continue a run from already de-duplicated rows."""
        run = cls.__new__(cls)
        run.rules = rules or Rules()
        run.order_cols = list(order_cols)
        run.skip_text_checks = None
        run.__dict__["survivors"] = survivors
        return run

    @classmethod
    def from_groups(cls, groups: DataFrame, rules: Rules | None = None) -> "Cleaning":
        """Continue a run from stored ``copy_groups``, as a stream keeps them."""
        run = cls.from_survivors(_survivors(groups), rules)
        run.__dict__["groups"] = groups
        return run

    @cached_property
    def checked(self) -> DataFrame:
        """Every raw row with nulled salary/date, coerced age and its first failed check."""
        return check_rows(self.raw, self.rules, self.skip_text_checks)

    @cached_property
    def validated(self) -> DataFrame:
        """Rows that pass the age and text checks, before de-duplication."""
        return self.checked.where(F.col("motivo").isNull()).select(
            "id", *COPY_KEY, *self.order_cols
        )

    @cached_property
    def groups(self) -> DataFrame:
        """All raw rows as groups of copies; see ``copy_groups``."""
        return materialize(copy_groups(self.checked, self.order_cols))

    @cached_property
    def survivors(self) -> DataFrame:
        """One row per group of copies: the first in load order, with ``copie``."""
        return _survivors(self.groups)

    @cached_property
    def staff(self) -> DataFrame:
        """The surviving rows with what needs no filling: id, department, whole age and age band."""
        age = F.col("eta").cast("bigint")
        return self.survivors.select("id", "reparto", age.alias("eta"), band(age, self.rules.age_bands).alias("fascia_eta"), *self.order_cols)

    @cached_property
    def fills(self) -> DataFrame:
        """Department and global fill values, taken before any filling."""
        return fill_values(self.survivors)

    @cached_property
    def group_rows(self) -> int:
        """Rows of the fill-value table: one per department plus the global row.

        Bounds every per-department table of the run, so later lookups need
        no further counting to decide on a broadcast."""
        return self.fills.count()

    @cached_property
    def imputed(self) -> DataFrame:
        return impute(self.survivors, self.fills, rows=self.group_rows)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize_types(self.imputed)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean table: the fourteen columns plus the load-order columns."""
        derived = add_derived(self.normalized, self.rules)
        return pay_position(derived, self.rules, rows=self.group_rows).select(*CLEAN_COLUMNS, *self.order_cols)

    def audit(self) -> DataFrame:
        """One row of the eleven cleaning counters."""

        def rows(reason: str | None) -> Column:
            return F.sum(F.when(F.col("motivo").eqNullSafe(F.lit(reason)), F.col("copie")))

        kept = F.col("motivo").isNull()
        counters = {
            "initial_rows": F.sum("copie"),
            "rows_after_validation_and_cleaning": F.count_if(kept),
            "negative_salaries_handled": F.sum("negativo"),
            "future_hire_dates_handled": F.sum("futura"),
            "invalid_ages_removed": rows(REASON_AGE),
            "invalid_names_removed": rows(REASON_NAME),
            "invalid_surnames_removed": rows(REASON_SURNAME),
            "invalid_departments_removed": rows(REASON_DEPARTMENT),
            "missing_stipendio_imputed_total": F.count_if(kept & F.col("stipendio").isNull()),
            "missing_data_assunzione_imputed_total": F.count_if(kept & F.col("data_assunzione").isNull()),
            "duplicati_rimossi": F.sum(F.when(kept, F.col("copie") - 1)),
        }
        return self.groups.agg(*[F.coalesce(counters[c], F.lit(0)).cast("bigint").alias(c) for c in AUDIT_COLUMNS])

    def duplicates(self) -> DataFrame:
        """Each validated row dropped as a copy, next to the row kept in its place."""
        return copies_with_survivor(self.validated, self.survivors, COPY_KEY, self.order_cols)

    def rejected(self) -> DataFrame:
        """Every raw row absent from the clean table, with the first check it failed."""
        failed = self.checked.where(F.col("motivo").isNotNull()).select(
            *self.order_cols, "id", "motivo"
        )
        dropped = self.validated.join(
            self.survivors.select(*self.order_cols), self.order_cols, "left_anti"
        ).select(*self.order_cols, "id", F.lit(REASON_DUPLICATE).alias("motivo"))
        return failed.unionByName(dropped)


def _survivors(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("motivo").isNull()).drop("motivo", "negativo", "futura")


def clean_employees(raw: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Raw employee records to the clean table (fourteen columns plus ``riga``)."""
    return Cleaning(raw, rules).clean


def cleaning_audit(raw: DataFrame, rules: Rules | None = None) -> DataFrame:
    """The eleven counters of what cleaning changed or removed."""
    return Cleaning(raw, rules).audit()


def rejected_rows(raw: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Quarantine table: raw rows dropped by cleaning, with the reason."""
    return Cleaning(raw, rules).rejected()


def duplicate_report(raw: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Copies dropped by de-duplication next to their surviving row."""
    d = Cleaning(raw, rules).duplicates()
    return d.select("riga", "id", "riga_tenuta", "id_tenuto")
