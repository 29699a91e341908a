"""Business rules of the workforce cleaning and reporting jobs.

Every threshold, edge and label the jobs use lives in the frozen ``Rules``
dataclass, so one object describes a run and tests can pin the clock.
Column names and labels are the workload's own (Italian) names: they are the
interface of the stored table and its views.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Clock used by the jobs when the caller gives none: the first
# instant after the last valid hire date of the staged exports.
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)

# Missing-value tokens recognised in CSV exports (the pandas read_csv defaults),
# matched exactly after unquoting. The empty field is missing too.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Characters that count as white space when deciding whether a name or a
# department holds any text: the Unicode White_Space set plus the four
# information separators U+001C..U+001F, as a regex character-class body.
BLANK_CLASS = (
    r"\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Columns of the raw employee record, in export order.
RAW_COLUMNS = ("id", "nome", "cognome", "eta", "stipendio", "data_assunzione", "reparto")

# Columns of the clean table, in output order (the load-order column follows).
CLEAN_COLUMNS = (
    "id", "nome", "cognome", "eta", "stipendio", "data_assunzione", "reparto",
    "anni_di_servizio", "stipendio_orario", "fascia_eta", "fascia_stipendio",
    "bonus", "anzianita", "valutazione_stipendio",
)

# Text columns that must hold some non-blank text, checked in this order.
REQUIRED_TEXT = ("nome", "cognome", "reparto")


@dataclass(frozen=True)
class Bands:
    """Left-closed intervals ``[edges[i], edges[i+1])`` labelled in order."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("Bands need exactly one more edge than labels")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("Band edges must be increasing")


INF = float("inf")

# Age bands: the labels do not match their edges (16 is '20-30', 30 is '31-40').
AGE_BANDS = Bands((0, 30, 40, 50, INF), ("20-30", "31-40", "41-50", "50+"))
# Salary bands in euro per year: low, middle, high.
SALARY_BANDS = Bands((0, 40000, 50000, INF), ("Basso", "Medio", "Alto"))
# Seniority bands on rounded years of service.
SENIORITY_BANDS = Bands((-1, 2, 5, 8, INF), ("Junior", "Mid", "Senior", "Expert"))

# Pay position labels: above, within and below the department mean.
PAY_ABOVE, PAY_WITHIN, PAY_BELOW = "Sopra Media", "Nella Media", "Sotto Media"


@dataclass(frozen=True)
class Rules:
    """Parameters of one cleaning run."""

    as_of: _dt.datetime = DEFAULT_AS_OF
    age_min: float = 16
    age_max: float = 70
    hours_per_week: int = 40
    weeks_per_year: int = 52
    days_per_year: float = 365.25
    # (upper bound in years, bonus) tiers; years at or above the last bound,
    # or unknown, get ``bonus_default``.
    bonus_tiers: tuple[tuple[float, int], ...] = ((2, 500), (5, 1000))
    bonus_default: int = 2000
    pay_low: float = 0.9
    pay_high: float = 1.1
    age_bands: Bands = AGE_BANDS
    salary_bands: Bands = SALARY_BANDS
    seniority_bands: Bands = SENIORITY_BANDS
    histogram_bins: int = 20
    required_text: tuple[str, ...] = field(default=REQUIRED_TEXT)

    @property
    def hours_per_year(self) -> int:
        return self.hours_per_week * self.weeks_per_year
