"""Text predicates and normalisation as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffwise.rules import BLANK_CLASS

_EDGE_BLANKS = rf"^[{BLANK_CLASS}]+|[{BLANK_CLASS}]+$"


def has_text(c: Column) -> Column:
    """True when ``c`` is non-null and holds a character that is not white space.

    Values are only tested, never trimmed: ``' IT'`` stays ``' IT'``.
    """
    return F.coalesce(c.rlike(rf"[^{BLANK_CLASS}]"), F.lit(False))


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode White_Space and U+001C..U+001F)."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")
