"""Months whose states late events have changed since."""

from __future__ import annotations

import datetime as dt

from staffwise.operators import hindsight

EVENTS = "evento_id BIGINT, dipendente_id BIGINT, tipo STRING, valido_dal TIMESTAMP_NTZ, ricevuto_il TIMESTAMP_NTZ, reparto STRING, stipendio DOUBLE"


def test_an_employee_with_many_events_is_compared_by_months(spark):
    start = dt.datetime(2026, 1, 1)
    times = [start + dt.timedelta(hours=2 * k) for k in range(280)]
    arrivals = [*times[:-1], dt.datetime(2026, 3, 5)]
    firsts = spark.createDataFrame([(k, 1, "VARIAZIONE_STIPENDIO", t, a, None, float(k)) for k, (t, a) in enumerate(zip(times, arrivals))], EVENTS)
    found = hindsight.changed_in_hindsight(firsts, dt.datetime(2026, 5, 1)).orderBy("mese").collect()
    assert [(r.mese, r.noto_allora, r.stipendio_allora, r.stipendio_oggi) for r in found] == [(dt.date(2026, m, 1), True, 278.0, 279.0) for m in (1, 2)]
    # Events that count at the same month ends are one row.
    assert hindsight._monthly_updates(firsts).count() == 2
