"""Plain-SQL statements of what the jobs compute, for checking them with another engine.

Each ``<job>.sql`` file states one job's result as DuckDB SQL over the raw
tables registered as views under their own names (``dipendenti_grezzi``,
``movimenti_personale``). They restate the rules row by row (window
ranking, no partial aggregates, no slicing), so agreement with the Spark
jobs is a real check. Shared steps are files too and are pulled in with
``{name}`` placeholders; ``{as_of}`` is the run's clock.
"""

from __future__ import annotations

import datetime as _dt
import os
import re

from staffwise.functions.dates import TIMESTAMP_PATTERN
from staffwise.rules import BLANK_CLASS, DEFAULT_AS_OF

_HERE = os.path.dirname(__file__)
# Results that repeat another statement over other rows: its name, and which of its steps is replaced by which.
_REPEATED = {"refresh_employee_table": ("clean_employees", {"survivors": "refreshed_rows"})}
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted([f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql")] + list(_REPEATED))


def statement(name: str, as_of: _dt.datetime = DEFAULT_AS_OF, al: _dt.datetime | None = None,
              steps: dict[str, str] | None = None) -> str:
    """The SQL of ``name``.sql with shared steps and parameters filled in.

    ``steps`` names the file to use instead of a shared step's own.
    """
    if name in _REPEATED:
        return statement(_REPEATED[name][0], as_of, al, _REPEATED[name][1])
    steps = steps or {}
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    values = {
        "as_of": as_of.isoformat(sep=" "),
        "al": (al or as_of).isoformat(sep=" "),
        "blank": BLANK_CLASS,
        "ts_pattern": TIMESTAMP_PATTERN.strip("^$"),
    }

    def fill(match: re.Match) -> str:
        key = match.group(1)
        if key in values:
            return values[key]
        if key in steps:
            return statement(steps[key], as_of, al)
        if os.path.exists(os.path.join(_HERE, f"{key}.sql")):
            return statement(key, as_of, al, steps)
        return match.group(0)

    # Placeholders are only filled in the file's own text; inserted values are left as they are.
    return _PLACEHOLDER.sub(fill, text)
