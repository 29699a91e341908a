"""Bringing the clean employee table up to date with the personnel events.

The exported rows and the feed know each other only by the employee's id. An id
that one row alone bears takes the changes; an id that several rows share does
not say whose they are, so these rows stay as exported and the employee is listed
for review. Changes are sent to a row by its load position, so a common id
puts no load on the join with the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.operators.dedup import COPY_KEY
from staffwise.operators.events import HIRE, apply_events, event_order, tagged_hires
from staffwise.plans.cleaning import Cleaning
from staffwise.rules import Rules
from staffwise.session import materialize

STATE = ("reparto", "stipendio", "data_assunzione")


@dataclass(frozen=True)
class Refresh:
    """The clean table after the events, and the employees whose events could not be applied."""

    clean: DataFrame
    review: DataFrame


def refresh_employees(survivors: DataFrame, firsts: DataFrame, rules: Rules) -> Refresh:
    """Apply the events effective by the run's clock to de-duplicated rows (``Cleaning.survivors``).

    A row takes its employee's department, salary and hire date where these are
    known, and goes if the employee has left. Employees whom no row knows are added
    from their latest hire if its data pass the row checks. Filling, bands and
    department means are then taken over the rows so obtained.
    """
    states = apply_events(firsts, rules.as_of)
    ids = survivors.where("id IS NOT NULL").groupBy("id").agg(F.count(F.lit(1)).alias("righe"), F.min("riga").alias("riga"))
    states = materialize(states.join(ids, states["dipendente_id"] == ids["id"], "left").drop("id"))

    updates = states.where("righe = 1").select("riga", "in_forza", *[F.col(c).alias(f"_{c}") for c in STATE])
    known = survivors.join(updates, "riga", "left").where("coalesce(in_forza, true)")
    known = known.withColumns({c: F.coalesce(f"_{c}", c) for c in STATE}).select("id", *COPY_KEY, "riga")

    effective = firsts.where((F.col("tipo") == HIRE) & (F.col("valido_dal") <= F.lit(rules.as_of).cast("timestamp_ntz")))
    latest = effective.groupBy("dipendente_id").agg(F.max_by(F.struct(*[c for c in firsts.columns if c != "dipendente_id"]), event_order()).alias("e"))
    hires = tagged_hires(latest.select("dipendente_id", "e.*"), rules).where("motivo IS NULL")
    hires = hires.select("dipendente_id", "nome", "cognome", F.col("_age").alias("eta"))
    new = states.where("righe IS NULL AND in_forza").drop("riga").join(hires, "dipendente_id")
    new = new.select(F.col("dipendente_id").alias("id"), *COPY_KEY, F.lit(None).cast("bigint").alias("riga"))

    rows = materialize(known.unionByName(new))
    review = states.where("righe > 1").select("dipendente_id", "righe", *STATE, "in_forza", "ultimo_evento_id")
    return Refresh(Cleaning.from_survivors(rows, rules).clean, review)
