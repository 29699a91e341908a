"""Which columns of a table determine others, nearly without exception."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A larger table is first looked at in part, which refutes most rules, and is dealt to one task for so many rows.
PART_FROM_ROWS = 1_000_000
TASK_ROWS = 300_000
PARTS = 16

COUNTS = "rule INT, exceptions BIGINT, repeated BIGINT"

Rule = tuple[tuple[str, ...], str]


def column_dependencies(rows: DataFrame, columns: list[str], tolerance: float = 0.01) -> DataFrame:
    """The minimal sets of ``columns`` (``determinanti``) that determine another one (``colonna``).

    A set determines a column if dropping at most the share ``tolerance`` of the
    rows leaves no two that agree on the set but differ in the column;
    ``eccezioni`` counts the rows to drop, ``righe_ripetute`` the rows that agree
    on the set with another. Sets are tried from the empty one upwards, and only
    while no part of them determines the column already. Null equals null and NaN equals NaN.

    Fewer rows never break a rule more often, nor do larger sets. So a rule that
    some of the rows break too often is refuted without the others, and a column
    that all others together do not determine is not tried with fewer of them.
    Every rule that is reported has been counted over all rows.
    """
    spark = rows.sparkSession
    names = {c: f"c{k}" for k, c in enumerate(columns)}
    floats = {c for c, kind in rows.select(*columns).dtypes if kind in ("double", "float")}
    table = rows.select(*[(_as_text(F.col(c)) if c in floats else F.col(c)).alias(n) for c, n in names.items()])
    total = table.count()
    parts = ("rows", "groups", "all") if total > PART_FROM_ROWS else ("all",)

    def holding(rules: list[Rule]) -> dict[Rule, tuple[int, int]]:
        counts: dict[Rule, tuple[int, int]] = {}
        for part in parts:
            counts = _exceptions(table, names, rules, part, total) if rules else {}
            rules = [r for r in rules if counts[r][0] <= tolerance * total]
        return {r: counts[r] for r in rules}

    found: dict[str, dict[tuple[str, ...], tuple[int, int]]] = {c: {} for c in columns}
    open_columns = list(columns)
    for size in range(len(columns)) if total else ():
        if size == 2:
            widest = [(tuple(o for o in columns if o != c), c) for c in columns if not found[c]]
            possible = {c for _, c in holding(widest)}
            open_columns = [c for c in columns if found[c] or c in possible]
        tried = [(s, c) for c in open_columns for s in combinations([o for o in columns if o != c], size)
                 if not any(set(part) <= set(s) for part in found[c])]
        for (s, c), counts in holding(tried).items():
            found[c][s] = counts
    result = [(c, ",".join(s), *counts) for c in columns for s, counts in found[c].items()]
    return spark.createDataFrame(result, "colonna STRING, determinanti STRING, eccezioni BIGINT, righe_ripetute BIGINT")


def _as_text(number: Column) -> Column:
    """Equal numbers as equal text, both zeros and all NaN included."""
    return F.when(number == 0, F.lit("0")).otherwise(number.cast("string"))


def _exceptions(table: DataFrame, names: dict[str, str], rules: list[Rule], part: str, total: int) -> dict[Rule, tuple[int, int]]:
    """For each rule: the rows that break it, and the rows that agree on its set with another.

    ``part`` tells what to count: "all", or a sixteenth of the "rows" or four of the "groups" that agree.
    Rows are dealt out by one or two columns that several sets share. What agrees
    on such a set is then in one task, which counts all these sets.
    """
    sixteenths = {"rows": 1, "groups": 4, "all": PARTS}[part]
    tasks = 1 + total * sixteenths // PARTS // TASK_ROWS
    sums = []
    for key, some in _by_shared_columns(rules).items():
        # The empty set makes one group of all rows, so only some of its rows can be looked at.
        by = [names[c] for c in key] if part == "groups" and key else list(names.values())
        kept = table if part == "all" else table.where(F.pmod(F.xxhash64(*by), F.lit(PARTS)) < sixteenths)
        if key:
            used = [n for c, n in names.items() if any(c in (*s, target) for s, target in some)]
            numbered = [(rules.index(r), [names[c] for c in r[0]], names[r[1]]) for r in some]
            sums.append(kept.select(*used).repartition(tasks, *[names[c] for c in key]).mapInArrow(_counter(numbered), COUNTS))
        else:
            for r in some:
                values = kept.groupBy(names[r[1]]).agg(F.count(F.lit(1)).alias("n"))
                sums.append(values.agg(F.lit(rules.index(r)).alias("rule"), (F.sum("n") - F.max("n")).alias("exceptions"), F.when(F.sum("n") > 1, F.sum("n")).otherwise(0).alias("repeated")))
    # One row per rule; a part of the table may have none for it.
    counts = reduce(DataFrame.unionAll, sums).groupBy("rule").agg(F.sum("exceptions").alias("exceptions"), F.sum("repeated").alias("repeated"))
    found = {r["rule"]: (r["exceptions"] or 0, r["repeated"] or 0) for r in counts.collect()}
    return {r: found.get(k, (0, 0)) for k, r in enumerate(rules)}


def _counter(rules: list[tuple[int, list[str], str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts (number, set, column) rules over the rows of a task, which holds all rows that agree on a set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        codes = {c: rows[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64) for c in rows.column_names}
        found = []
        repeats: dict[tuple[str, ...], tuple[np.ndarray, np.ndarray]] = {}
        for number, chosen, target in rules:
            if tuple(chosen) not in repeats:
                repeats[tuple(chosen)] = _repeats([codes[c] for c in chosen])
            at, group = repeats[tuple(chosen)]
            most = np.zeros(rows.num_rows, np.int64)
            pairs, n = np.unique(group * rows.num_rows + codes[target][at], return_counts=True)
            np.maximum.at(most, pairs // rows.num_rows, n)
            found.append((number, len(at) - int(most.sum()), len(at)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))], names=["rule", "exceptions", "repeated"])

    return count


def _repeats(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows that agree with another in all ``columns``, and the number of each one's group."""
    at, group = np.arange(len(columns[0])), np.zeros(len(columns[0]), np.int64)
    for c in columns:
        _, group, n = np.unique(group * len(c) + c[at], return_inverse=True, return_counts=True)
        # A row alone in its group stays so when more columns are compared.
        more = n[group] > 1
        at, group = at[more], group[more]
    return at, group


def _by_shared_columns(rules: list[Rule]) -> dict[tuple[str, ...], list[Rule]]:
    """``rules`` by one or two columns of their set, chosen so that few choices serve all."""
    shared: dict[tuple[str, ...], list[Rule]] = {}
    left = list(rules)
    while left:
        options: dict[tuple[str, ...], list[Rule]] = {}
        for r in left:
            for key in combinations(r[0], min(2, len(r[0]))):
                options.setdefault(key, []).append(r)
        key = max(options, key=lambda k: len(options[k]))
        shared[key] = options[key]
        left = [r for r in left if r not in options[key]]
    return shared
