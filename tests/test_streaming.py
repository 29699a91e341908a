"""Streams end with exactly the batch results, across batches, restarts and replays.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from frames import diff

from staffwise.operators import events as ev
from staffwise.operators import summaries as summ
from staffwise.plans.cleaning import Cleaning
from staffwise.rules import Rules
from staffwise.streaming import clean as sclean
from staffwise.streaming import events as sevents

RULES = Rules(as_of=dt.datetime(2025, 1, 1))
RAW_SCHEMA = pa.schema([("id", pa.int64()), ("nome", pa.string()), ("cognome", pa.string()), ("eta", pa.string()),
                        ("stipendio", pa.float64()), ("data_assunzione", pa.string()), ("reparto", pa.string()),
                        ("riga", pa.int64())])

# Made-up raw records; riga 5 is a copy of riga 2 that lands first.
RAW_PARTS = [
    [(105, "Ada", "Neri", "30", 30000.0, "2020-01-01", "IT", 5), (103, "Bea", "Riva", "41", None, "2019-05-01", "IT", 6),
     (104, "Cia", "Bo", "15", 1000.0, "2020-01-01", "IT", 7)],
    [(102, "Ada", "Neri", "30", 30000.0, "2020-01-01", "IT", 2), (101, "Dan", "Sio", "52", 52000.0, None, "HR", 1),
     (106, "Eli", "Tau", "29.5", -3.0, "2099-01-01", "HR", 8)],
    [(107, "Fio", "Uva", "33", 41000.0, "2018-03-03", "HR", 9), (108, "Gil", "Ve", "44", 47000.0, "2010-10-10", "IT", 10),
     (None, "Hal", "Zo", "38", None, None, "Legal", 11), (109, "Fio", "Uva", "33", 41000.0, "2018-03-03", "HR", 12)],
]


def land(folder: str, rows, schema: pa.Schema, index: int) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"part-{index:04d}.parquet"))


def all_rows(spark, parts, schema_ddl):
    return spark.createDataFrame([r for p in parts for r in p], schema_ddl)


RAW_DDL = ("id BIGINT, nome STRING, cognome STRING, eta STRING, stipendio DOUBLE, data_assunzione STRING, "
           "reparto STRING, riga BIGINT")


def drop_last_commit(checkpoint: str) -> None:
    """Forget that the last batch finished, as if the job died right after its writes."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_headcount_stream_counts_each_record_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), "prova_organico", str(tmp_path / "ckpt")
    for i, part in enumerate(RAW_PARTS):
        land(landing, part, RAW_SCHEMA, i)
        sclean.start_department_headcount(spark, landing, out, ckpt, RULES).awaitTermination()
    expected = summ.department_headcount(Cleaning(all_rows(spark, RAW_PARTS, RAW_DDL), RULES).clean)
    assert diff(sclean.current_headcount(spark, out).toPandas(), expected.toPandas(), ordered=True) == []


EVENT_SCHEMA = pa.schema([("evento_id", pa.int64()), ("dipendente_id", pa.int64()), ("tipo", pa.string()),
                          ("valido_dal", pa.timestamp("us")), ("ricevuto_il", pa.timestamp("us")),
                          ("reparto", pa.string()), ("stipendio", pa.float64()), ("nome", pa.string()),
                          ("cognome", pa.string()), ("eta", pa.string())])
EVENT_DDL = ("evento_id BIGINT, dipendente_id BIGINT, tipo STRING, valido_dal TIMESTAMP_NTZ, ricevuto_il TIMESTAMP_NTZ, "
             "reparto STRING, stipendio DOUBLE, nome STRING, cognome STRING, eta STRING")


def d(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


# Made-up events in arrival order: the transfer of day 5 arrives last; event 1 is redelivered.
EVENT_PARTS = [
    [(1, 10, "ASSUNZIONE", d(0), d(0, 2), "IT", 30000.0, "Ada", "Neri", "30"),
     (2, 11, "ASSUNZIONE", d(1), d(12), "HR", 28000.0, "Bea", "Riva", "40")],
    [(3, 10, "VARIAZIONE_STIPENDIO", d(10), d(10), None, 32000.0, None, None, None),
     (1, 10, "ASSUNZIONE", d(0), d(13), "IT", 30000.0, "Ada", "Neri", "30"),
     (4, 11, "CESSAZIONE", d(20), d(20), None, None, None, None, None)],
    [(5, 10, "TRASFERIMENTO", d(5), d(40), "Ops", None, None, None, None),
     (6, 12, "ASSUNZIONE", d(30), d(29), "IT", 1.0, "Cia", "Bo", "50")],
]


def test_event_state_stream_matches_batch(spark, tmp_path):
    landing, state, ckpt = str(tmp_path / "in"), "prova_stato", str(tmp_path / "ckpt")
    for i, part in enumerate(EVENT_PARTS):
        land(landing, part, EVENT_SCHEMA, i)
        sevents.start_apply_events(spark, landing, state, ckpt).awaitTermination()
        if i == 0:
            drop_last_commit(ckpt)
    expected = ev.apply_events(ev.first_deliveries(all_rows(spark, EVENT_PARTS, EVENT_DDL)))
    assert diff(sevents.current_employees(spark, state).toPandas(), expected.toPandas()) == []


LINES_SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
HEADER = "id,nome,cognome,eta,stipendio,data_assunzione,reparto"


def export(name: str, body: list[str], header: str = HEADER):
    return [(name, i + 1, line) for i, line in enumerate([header, *body])]
