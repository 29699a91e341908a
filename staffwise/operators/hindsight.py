"""What reports of the past would say today.

An event has two times: when it takes effect and when it became known. A state at
a month's end differs from what was known then only through events that took
effect before that end and arrived after it, so only the employees and months of
such events are looked at.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import ts_literal
from staffwise.operators.events import field_updates

FIELDS = ("reparto", "stipendio", "data_assunzione", "in_forza")


def changed_in_hindsight(firsts: DataFrame, al: _dt.datetime) -> DataFrame:
    """Per month ended by ``al``, the employees whose state at its end was not, or not rightly, known then.

    ``firsts`` holds each event's first delivery. Columns ending in ``_allora``
    tell what was known at the month's end, those in ``_oggi`` what is known now.
    """
    first = F.trunc(F.col("valido_dal").cast("date"), "month")
    last = F.add_months(F.trunc(F.least("ricevuto_il", ts_literal(al)).cast("date"), "month"), -1)
    late = firsts.select("dipendente_id", first.alias("da"), last.alias("a")).where("da <= a")
    late = late.select("dipendente_id", F.explode(F.expr("sequence(da, a, INTERVAL 1 MONTH)")).alias("mese")).distinct()

    then = F.col("noto") <= F.col("mese")
    states = _monthly_updates(firsts).join(late, "dipendente_id").where("dal <= mese")
    latest = [F.max_by(F.col(f), F.when(known, F.col(f"_o_{f}"))).alias(f"{f}_{name}")
              for name, known in (("allora", then), ("oggi", F.lit(True))) for f in FIELDS]
    states = states.groupBy("mese", "dipendente_id").agg(F.bool_or(then).alias("noto_allora"), *latest)

    def employed(name: str, known: Column) -> Column:
        return F.when(known, F.coalesce(f"in_forza_{name}", F.lit(True)))

    states = states.withColumns({"in_forza_allora": employed("allora", F.col("noto_allora")), "in_forza_oggi": employed("oggi", F.lit(True))})
    same = F.col("noto_allora")
    for f in FIELDS:
        same = same & F.col(f"{f}_allora").eqNullSafe(F.col(f"{f}_oggi"))
    return states.where(~same).select("mese", "dipendente_id", "noto_allora", *[f"{f}_{when}" for f in FIELDS for when in ("allora", "oggi")])


def _monthly_updates(firsts: DataFrame) -> DataFrame:
    """What each employee's events of a month (``dal``) that became known in the same month (``noto``) set together.

    Only month ends are looked at, so these events count at the same ones. An employee
    has few such pairs of months, however many events.
    """
    updates = field_updates(firsts, keep=("valido_dal", "ricevuto_il"))
    months = [F.trunc(F.col(t).cast("date"), "month").alias(m) for t, m in (("valido_dal", "dal"), ("ricevuto_il", "noto"))]
    latest = [c for f in FIELDS for c in (F.max_by(f, f"_o_{f}").alias(f), F.max(f"_o_{f}").alias(f"_o_{f}"))]
    return updates.groupBy("dipendente_id", *months).agg(*latest)
