"""Personnel event feed: de-duplication, current state, histories and monitoring.

The feed is delivered at least once and out of order. Every result here is
a function of the *set* of distinct events, never of arrival order:

* de-duplication keeps, per event id, the delivery that arrived first;
* an employee's state takes each field from the latest event (by effective
  time, then event id) that sets it.

"Latest event that sets the field" is a ``max_by`` aggregate, so the current
state of all employees is one partial/final aggregate: an employee with a
great many events is combined map-side like any other. The same per-field
rule makes two partial states mergeable (see ``merge_states``), which is
what lets a stream apply events batch by batch, in any order, any number of
times.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import ts_literal
from staffwise.functions.numbers import with_parsed_decimal
from staffwise.functions.text import has_text
from staffwise.rules import Rules
from staffwise.session import materialize

HIRE, SALARY_CHANGE, TRANSFER, LEAVE = "ASSUNZIONE", "VARIAZIONE_STIPENDIO", "TRASFERIMENTO", "CESSAZIONE"

EVENT_COLUMNS = (
    "evento_id", "dipendente_id", "tipo", "valido_dal", "ricevuto_il",
    "reparto", "stipendio", "nome", "cognome", "eta",
)

STATE_COLUMNS = ("dipendente_id", "reparto", "stipendio", "data_assunzione", "in_forza", "ultimo_evento_id")

MICROS_PER_HOUR = 3_600_000_000


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id: the delivery with the smallest arrival time, plus
    ``consegne``, the number of deliveries."""
    payload = F.struct(*[F.col(c) for c in EVENT_COLUMNS if c != "evento_id"])
    agg = events.groupBy("evento_id").agg(
        F.min_by(payload, F.col("ricevuto_il")).alias("_first"), F.count(F.lit(1)).alias("consegne")
    )
    return agg.select(
        "evento_id", *[F.col(f"_first.{c}").alias(c) for c in EVENT_COLUMNS if c != "evento_id"], "consegne"
    )


def event_order(prefix: str = "") -> Column:
    """Order of events of one employee: effective time, then event id."""
    return F.struct(F.col(f"{prefix}valido_dal").alias("t"), F.col(f"{prefix}evento_id").alias("id"))


def _sets_department() -> Column:
    return F.col("tipo").isin(HIRE, TRANSFER) & has_text(F.col("reparto"))


def _sets_salary() -> Column:
    s = F.col("stipendio")
    return F.col("tipo").isin(HIRE, SALARY_CHANGE) & F.coalesce(~F.isnan(s) & (s >= 0), F.lit(False))


def field_updates(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each event as a partial state: the fields it sets, each stamped with the
    event's order (null where the event does not set that field). ``keep`` names
    columns of the event to carry along."""
    order = event_order()

    def stamp(cond: Column) -> Column:
        return F.when(cond, order)

    return events.select(
        "dipendente_id",
        F.when(_sets_department(), F.col("reparto")).alias("reparto"),
        stamp(_sets_department()).alias("_o_reparto"),
        F.when(_sets_salary(), F.col("stipendio")).alias("stipendio"),
        stamp(_sets_salary()).alias("_o_stipendio"),
        F.when(F.col("tipo") == HIRE, F.col("valido_dal")).alias("data_assunzione"),
        stamp(F.col("tipo") == HIRE).alias("_o_data_assunzione"),
        F.when(F.col("tipo").isin(HIRE, LEAVE), F.col("tipo") == HIRE).alias("in_forza"),
        stamp(F.col("tipo").isin(HIRE, LEAVE)).alias("_o_in_forza"),
        F.col("evento_id").alias("ultimo_evento_id"),
        order.alias("_o_ultimo_evento_id"),
        *keep,
    )


STAMPED = ("reparto", "stipendio", "data_assunzione", "in_forza", "ultimo_evento_id")


def combine_states(stamped: DataFrame) -> DataFrame:
    """Merge any number of stamped partial states per employee: each field from
    the latest stamp. Commutative, associative and idempotent."""
    aggs = []
    for f in STAMPED:
        aggs.append(F.max_by(F.col(f), F.col(f"_o_{f}")).alias(f))
        aggs.append(F.max(F.col(f"_o_{f}")).alias(f"_o_{f}"))
    return stamped.groupBy("dipendente_id").agg(*aggs)


def finish_state(stamped_state: DataFrame) -> DataFrame:
    """Drop the stamps; an employee with no hire or leave event counts as employed."""
    return stamped_state.select(
        "dipendente_id", "reparto", "stipendio", "data_assunzione",
        F.coalesce(F.col("in_forza"), F.lit(True)).alias("in_forza"),
        "ultimo_evento_id",
    )


def merge_states(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert stamped states: re-applying the same updates leaves the result unchanged."""
    return combine_states(current.unionByName(updates))


def current_state(events: DataFrame, al: _dt.datetime | None = None) -> DataFrame:
    """Stamped current state per employee from de-duplicated events effective up to ``al``."""
    if al is not None:
        events = events.where(F.col("valido_dal") <= ts_literal(al))
    return combine_states(field_updates(events))


def apply_events(events: DataFrame, al: _dt.datetime | None = None) -> DataFrame:
    """Current department, salary, hire date, employment flag and last event per employee."""
    return finish_state(current_state(events, al))


def headcount_at(events: DataFrame, al: _dt.datetime) -> DataFrame:
    """Employed people per department (null for unknown) at instant ``al``."""
    state = apply_events(events, al)
    return state.where("in_forza").groupBy("reparto").agg(F.count(F.lit(1)).alias("numero_dipendenti"))


def history_intervals(events: DataFrame, slices: int | None = None) -> DataFrame:
    """State after every event and the interval until the employee's next event.

    A running "latest value" per employee is an ordered scan. Rather than a
    window over each employee's whole history (one task per employee, however
    many events), the events are range-partitioned on (employee, time, id)
    into slices and materialised; each slice is scanned on its own and what an
    employee carries into a slice (its last known values and the next slice's
    first time) comes from a table with one row per (slice, employee).
    """
    spark = events.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    upd = field_updates(events).select(
        "*", F.col("_o_ultimo_evento_id.t").alias("valido_da"), F.col("ultimo_evento_id").alias("evento_id")
    )
    sliced = materialize(
        upd.repartitionByRange(slices, "dipendente_id", "valido_da", "evento_id")
           .withColumn("_slice", F.spark_partition_id())
    )
    fields = ("reparto", "stipendio", "in_forza")
    # What each (slice, employee) hands on: last set value of each field, first time in the slice.
    summary = sliced.groupBy("_slice", "dipendente_id").agg(
        *[F.max_by(F.col(f), F.col(f"_o_{f}")).alias(f"_last_{f}") for f in fields],
        *[F.max(F.col(f"_o_{f}")).alias(f"_lo_{f}") for f in fields],
        F.min("valido_da").alias("_first_t"),
    )
    by_emp = Window.partitionBy("dipendente_id").orderBy("_slice")
    before = by_emp.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_slice", "dipendente_id",
        *[F.max_by(F.col(f"_last_{f}"), F.col(f"_lo_{f}")).over(before).alias(f"_in_{f}") for f in fields],
        F.lead("_first_t").over(by_emp).alias("_next_t"),
    )
    rows = sliced.join(carry, ["_slice", "dipendente_id"], "inner")
    within = Window.partitionBy("_slice", "dipendente_id").orderBy("valido_da", "evento_id")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    out = rows.select(
        "evento_id", "dipendente_id", "valido_da",
        F.coalesce(F.lead("valido_da").over(within), F.col("_next_t")).alias("valido_a"),
        *[F.coalesce(F.last(F.col(f), ignorenulls=True).over(upto), F.col(f"_in_{f}")).alias(f) for f in fields],
    )
    return out.withColumn("in_forza", F.coalesce(F.col("in_forza"), F.lit(True))).select(
        "evento_id", "dipendente_id", "valido_da", "valido_a", "reparto", "stipendio", "in_forza"
    )


def monthly_movements(events: DataFrame) -> DataFrame:
    """Events and distinct employees per (month of effect, type, department as delivered)."""
    mese = F.trunc(F.col("valido_dal").cast("date"), "month").alias("mese")
    return events.groupBy(mese, "tipo", "reparto").agg(
        F.count(F.lit(1)).alias("numero_eventi"),
        F.count_distinct("dipendente_id").alias("dipendenti"),
    )


def delivery_report(events: DataFrame, firsts: DataFrame, late_hours: float = 48) -> DataFrame:
    """Per arrival day: deliveries, repeats, late and early first deliveries and the largest delay."""
    day = F.col("ricevuto_il").cast("date").alias("giorno")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("valido_dal"), F.col("ricevuto_il"))
    all_days = events.groupBy(day).agg(F.count(F.lit(1)).alias("consegne"))
    first_days = firsts.groupBy(day).agg(
        F.count(F.lit(1)).alias("_firsts"),
        F.count_if(delay_us > F.lit(int(late_hours * MICROS_PER_HOUR))).alias("in_ritardo"),
        F.count_if(F.col("ricevuto_il") < F.col("valido_dal")).alias("anticipati"),
        (F.max(delay_us) / F.lit(float(MICROS_PER_HOUR))).alias("ritardo_massimo_ore"),
    )
    out = all_days.join(first_days, "giorno", "left")
    return out.select(
        "giorno", "consegne",
        (F.col("consegne") - F.coalesce(F.col("_firsts"), F.lit(0))).cast("bigint").alias("ripetute"),
        F.coalesce(F.col("in_ritardo"), F.lit(0)).cast("bigint").alias("in_ritardo"),
        F.coalesce(F.col("anticipati"), F.lit(0)).cast("bigint").alias("anticipati"),
        "ritardo_massimo_ore",
    )


def tagged_hires(firsts: DataFrame, rules: Rules) -> DataFrame:
    """Hire events with their age as a number (``_age``) and ``motivo``, the first check of the employee table they fail."""
    hires = with_parsed_decimal(firsts.where(F.col("tipo") == HIRE), "eta", "_age")
    age = F.col("_age")
    age_ok = F.coalesce(age.between(F.lit(float(rules.age_min)), F.lit(float(rules.age_max))), F.lit(False))
    reason = F.when(~age_ok, F.lit("eta"))
    for c in rules.required_text:
        reason = reason.when(~has_text(F.col(c)), F.lit(c))
    return hires.withColumn("motivo", reason)


def check_hires(firsts: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Hire events checked with the employee-table rules; ``motivo`` is the first failure or null."""
    s = F.col("stipendio")
    return tagged_hires(firsts, rules or Rules()).select(
        "evento_id", "dipendente_id", "motivo",
        F.coalesce(~F.isnan(s) & (s >= 0), F.lit(False)).alias("stipendio_valido"),
    )

