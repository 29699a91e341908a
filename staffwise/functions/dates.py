"""Timestamp parsing and elapsed-time arithmetic as built-in column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.text import strip_blanks

# yyyy-M-d, optionally followed by a space or 'T' and H:m, optional :s and an
# optional fraction of up to six digits.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(\.[0-9]{1,6})?)?)?$"
)

MICROS_PER_DAY = 86_400_000_000


def ts_literal(value: _dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal (no time zone), null for None.

    Built from the ISO text, so the value does not depend on the time zone of
    the Python process or the session."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_parts(text: Column) -> Column:
    """The numeric parts of a well-formed date-time text as ARRAY<STRING>, null otherwise."""
    t = strip_blanks(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.split(t, "[-T :.]"))


def timestamp_from_parts(parts: Column) -> Column:
    """TIMESTAMP_NTZ from ``timestamp_parts``, null when it names no real date and time."""

    def part(i: int, default: str | None = None) -> Column:
        p = F.try_element_at(parts, F.lit(i))
        return p if default is None else F.coalesce(p, F.lit(default))

    hour = part(4, "0").try_cast("int")
    minute = part(5, "0").try_cast("int")
    second = F.concat(part(6, "0"), F.lit("."), part(7, "0")).try_cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"), hour, minute, second
    )
    return F.when((hour < 24) & (minute < 60) & (second < 60), ts)


def parse_timestamp(text: Column) -> Column:
    """Hire-date text to TIMESTAMP_NTZ, null when it is not a real date and time.

    Accepts ``2020-1-5``, ``2020-01-05 08:30`` and ``2020-01-05T08:30:15.25``;
    rejects ``31/12/2019``, ``2021-02-30``, ``25:00`` and words. For whole
    tables prefer ``with_parsed_timestamp``, which splits each text once.
    """
    return timestamp_from_parts(timestamp_parts(text))


def with_parsed_timestamp(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` with ``target`` = ``source`` parsed as by ``parse_timestamp``.

    The text is stripped and split in a projection of its own: the optimizer
    keeps a projection whose result is used several times, so every row is
    split once rather than once per date part.
    """
    parts = f"_{target}_parts"
    return (df.withColumn(parts, timestamp_parts(F.col(source)))
              .withColumn(target, timestamp_from_parts(F.col(parts)))
              .drop(parts))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days in ``end - start``, rounded toward minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def to_micros(ts: Column) -> Column:
    """TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00 (BIGINT)."""
    return F.timestamp_diff("MICROSECOND", ts_literal(_dt.datetime(1970, 1, 1)), ts)


def from_micros(micros: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 back to TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", micros, ts_literal(_dt.datetime(1970, 1, 1)))
