"""How long people stay and how many there were at most."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import MICROS_PER_DAY, to_micros, ts_literal, whole_days_between
from staffwise.operators.events import HIRE, LEAVE, event_order, field_updates
from staffwise.operators.ranking import running_total


def tenure_survival(firsts: DataFrame, al: _dt.datetime) -> DataFrame:
    """Per department of hire, the estimated share of new hires still employed after so many days.

    People who are still employed at ``al`` are known to have stayed until then
    and no longer, so they count among those at risk up to their present tenure
    (the Kaplan-Meier estimate). Only the first hire and the first leave after it
    matter.
    """
    events = firsts.where(F.col("valido_dal") <= ts_literal(al))
    hired = events.where(F.col("tipo") == HIRE).groupBy("dipendente_id").agg(F.min(event_order()).alias("assunto"))
    order = F.col("_o_ultimo_evento_id")
    rows = field_updates(events, keep=("tipo",)).join(hired, "dipendente_id")
    people = rows.groupBy("dipendente_id", "assunto").agg(
        F.max_by("reparto", F.when(F.col("_o_reparto") <= F.col("assunto"), F.col("_o_reparto"))).alias("reparto"),
        F.min(F.when((F.col("tipo") == LEAVE) & (order > F.col("assunto")), order)).alias("uscita"))
    days = whole_days_between(F.col("assunto.t"), F.coalesce("uscita.t", ts_literal(al)))
    lengths = people.groupBy("reparto", days.alias("giorni")).agg(F.count(F.lit(1)).alias("persone"), F.count("uscita").alias("usciti"))
    # Day 0 is there for every department, also if nobody stayed for less than a day.
    starts = lengths.select("reparto").distinct().select("reparto", F.lit(0).cast("bigint").alias("giorni"), F.lit(0).alias("persone"), F.lit(0).alias("usciti"))
    lengths = lengths.unionByName(starts).groupBy("reparto", "giorni").agg(F.sum("persone").alias("persone"), F.sum("usciti").alias("usciti"))
    # One row per department and length in days.
    longer = Window.partitionBy("reparto").orderBy(F.desc("giorni"))
    upto = Window.partitionBy("reparto").orderBy("giorni")
    lengths = lengths.withColumn("a_rischio", F.sum("persone").over(longer)).where("giorni = 0 OR usciti > 0")
    return lengths.select("reparto", "giorni", "a_rischio", "usciti", F.product(1 - F.col("usciti") / F.col("a_rischio")).over(upto).alias("permanenza"))


def peak_headcount(intervals: DataFrame, al: _dt.datetime) -> DataFrame:
    """The highest headcount of every department and of all together, when it was first reached and for how long it held.

    ``intervals`` are ``history_intervals`` that start by ``al``. Every interval
    adds one person at its start and takes one away at its end; the sum of these
    changes up to a moment is the headcount at that moment.
    """
    worked = intervals.where("in_forza AND (valido_a IS NULL OR valido_da < valido_a)")
    places = F.array(F.struct("reparto", F.lit(False).alias("azienda")), F.struct(F.lit(None).cast("string").alias("reparto"), F.lit(True).alias("azienda")))
    changes = F.array(F.struct(F.col("valido_da").alias("momento"), F.lit(1).alias("variazione")), F.struct(F.col("valido_a").alias("momento"), F.lit(-1).alias("variazione")))
    moves = worked.select(F.inline(places), "valido_da", "valido_a").select("azienda", "reparto", F.inline(changes)).where("momento IS NOT NULL")
    moves = moves.groupBy("azienda", "reparto", "momento").agg(F.sum("variazione").alias("variazione")).where("variazione != 0")
    counted = running_total(moves, ["azienda", "reparto"], "momento", "variazione", "presenti", "successivo")
    lasted = to_micros(F.coalesce("successivo", ts_literal(al))) - to_micros(F.col("momento"))
    levels = counted.groupBy("azienda", "reparto", "presenti").agg(
        F.min("momento").alias("momento"), F.sum(lasted).alias("durata"), F.sum("variazione").alias("variazione"))
    return levels.groupBy("azienda", "reparto").agg(
        F.max("presenti").alias("massimo"), F.max_by("momento", "presenti").alias("raggiunto_il"),
        (F.max_by("durata", "presenti") / F.lit(float(MICROS_PER_DAY))).alias("giorni_al_massimo"), F.sum("variazione").alias("attuale"),
    ).where("massimo > 0").select("reparto", "azienda", "massimo", "raggiunto_il", "giorni_al_massimo", "attuale")
