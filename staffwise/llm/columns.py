"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_ROWS = 256


def utf8_texts(texts: pa.Array) -> Iterable[bytes]:
    """The UTF-8 bytes of each text; a null text is empty. Few texts are held as objects at a time."""
    for at in range(0, len(texts), SLICE_ROWS):
        for text in texts.slice(at, SLICE_ROWS).cast(pa.binary()).to_pylist():
            yield text or b""


def per_texts(make: Callable[[], Callable[[list[bytes]], list]], spark_type: str, arrow_type: pa.DataType):
    """A column function of a text, computed for a few hundred texts at a time. ``make`` builds the
    function once per task; it returns one value for each text it gets."""

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        several = make()
        for texts in parts:
            yield pa.array([v for group in batched(utf8_texts(texts), SLICE_ROWS) for v in several(list(group))], type=arrow_type)

    # Spark reads the kind of function from its hints, which must be types here, not text.
    run.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, spark_type)


def per_text(make: Callable[[], Callable[[bytes], object]], spark_type: str, arrow_type: pa.DataType):
    """A column function of one text; ``make`` builds the per-text function once per task."""

    def each():
        one = make()
        return lambda texts: [one(t) for t in texts]

    return per_texts(each, spark_type, arrow_type)


def hex16(value: Column) -> Column:
    """A 64-bit number as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
