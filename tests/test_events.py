"""Personnel event feed: state, histories and monitoring against plain SQL on made-up events."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from staged import duck_over_frames
from frames import diff

from staffwise.operators import events as ev
from staffwise.statements import statement

COLS = ["evento_id", "dipendente_id", "tipo", "valido_dal", "ricevuto_il", "reparto", "stipendio", "nome", "cognome", "eta"]
SCHEMA = ("evento_id BIGINT, dipendente_id BIGINT, tipo STRING, valido_dal TIMESTAMP_NTZ, ricevuto_il TIMESTAMP_NTZ, "
          "reparto STRING, stipendio DOUBLE, nome STRING, cognome STRING, eta STRING")


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


# A made-up feed: redeliveries, late and early arrivals, equal effective times,
# blank departments, bad salaries, leave and re-hire, events before the hire.
EVENTS = [
    (1, 10, "ASSUNZIONE", t(0), t(0, 5), "IT", 30000.0, "Ada", "Neri", "30"),
    (1, 10, "ASSUNZIONE", t(0), t(3), "IT", 30000.0, "Ada", "Neri", "30"),        # redelivery
    (2, 10, "VARIAZIONE_STIPENDIO", t(10), t(10, 1), None, 32000.0, None, None, None),
    (3, 10, "TRASFERIMENTO", t(20), t(60), "  ", None, None, None, None),          # blank department, late
    (4, 10, "TRASFERIMENTO", t(5), t(70), "HR", None, None, None, None),           # very late, older effect
    (5, 10, "VARIAZIONE_STIPENDIO", t(30), t(25), None, -5.0, None, None, None),   # negative, early
    (6, 11, "ASSUNZIONE", t(1), t(1), "Legal", float("nan"), "Bea", "  ", "15"),
    (7, 11, "CESSAZIONE", t(40), t(40), None, None, None, None, None),
    (8, 11, "ASSUNZIONE", t(50), t(51), "IT", 41000.0, "Bea", "Riva", "31"),        # re-hire
    (9, 12, "VARIAZIONE_STIPENDIO", t(2), t(2), None, 25000.0, None, None, None),  # no hire in the feed
    (10, 12, "TRASFERIMENTO", t(2), t(2), "Ops", None, None, None, None),          # same effective time
    (11, 13, "CESSAZIONE", t(3), t(3), None, None, None, None, None),
    (12, 14, "ASSUNZIONE", t(4), t(4, 49), "IT", 0.0, "Cia", "Bo", "abc"),
]


@pytest.fixture(scope="module")
def feed(spark):
    frame = pd.DataFrame(EVENTS, columns=COLS)
    return spark.createDataFrame(EVENTS, SCHEMA), duck_over_frames(movimenti_personale=frame)


def test_first_deliveries(feed):
    df, con = feed
    assert diff(ev.first_deliveries(df).toPandas(), con.execute(statement("dedup_personnel_events")).df()) == []


@pytest.mark.parametrize("al", [None, t(4), t(35)])
def test_current_state(feed, al):
    df, con = feed
    got = ev.apply_events(ev.first_deliveries(df), al).toPandas()
    expected = con.execute(statement("apply_personnel_events", al=al or dt.datetime(2100, 1, 1))).df()
    assert diff(got, expected) == []


def test_state_by_hand(feed):
    df, _ = feed
    state = {r.dipendente_id: r for r in ev.apply_events(ev.first_deliveries(df)).collect()}
    assert (state[10].reparto, state[10].stipendio, state[10].in_forza) == ("HR", 32000.0, True)
    assert (state[11].reparto, state[11].data_assunzione, state[11].in_forza) == ("IT", t(50), True)
    assert (state[12].reparto, state[12].ultimo_evento_id) == ("Ops", 10)
    assert state[13].in_forza is False


def test_headcount_ignores_later_effects(feed):
    df, con = feed
    got = ev.headcount_at(ev.first_deliveries(df), t(45)).toPandas()
    assert diff(got, con.execute(statement("headcount_as_of", al=t(45))).df()) == []


def test_history_intervals(feed):
    df, con = feed
    got = ev.history_intervals(ev.first_deliveries(df), slices=3).toPandas()
    assert diff(got, con.execute(statement("employee_history_intervals")).df()) == []


def test_history_last_rows_match_state(feed):
    df, _ = feed
    firsts = ev.first_deliveries(df)
    hist = ev.history_intervals(firsts, slices=2).where("valido_a IS NULL")
    last = {(r.dipendente_id, r.reparto, r.stipendio, r.in_forza) for r in hist.collect()}
    state = {(r.dipendente_id, r.reparto, r.stipendio, r.in_forza) for r in ev.apply_events(firsts).collect()}
    assert last == state


def test_merge_is_idempotent_and_order_free(spark, feed):
    df, _ = feed
    firsts = ev.first_deliveries(df)
    early, late = firsts.where("evento_id % 2 = 0"), firsts.where("evento_id % 2 = 1")
    once = ev.current_state(firsts)
    parts = ev.merge_states(ev.current_state(late), ev.current_state(early))
    again = ev.merge_states(parts, ev.current_state(firsts))
    for other in (parts, again):
        assert diff(ev.finish_state(other).toPandas(), ev.finish_state(once).toPandas()) == []


@pytest.mark.parametrize("name", ["monthly_movements_by_department", "late_event_report", "validate_hire_events"])
def test_monitoring(feed, name):
    df, con = feed
    firsts = ev.first_deliveries(df)
    got = {
        "monthly_movements_by_department": lambda: ev.monthly_movements(firsts),
        "late_event_report": lambda: ev.delivery_report(df, firsts),
        "validate_hire_events": lambda: ev.check_hires(firsts),
    }[name]().toPandas()
    assert diff(got, con.execute(statement(name)).df()) == []
