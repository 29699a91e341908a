"""Records that belong to one person although they differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.operators.components import smallest_reachable
from staffwise.operators.near_names import MOST_ERRORS, near_rows
from staffwise.operators.profiling import add_spelling_form
from staffwise.session import lookup_join, materialize

NAMES = ("nome", "cognome")
KNOWN = ("id", "eta", "stipendio", "data_assunzione", "reparto")

# Records whose names one task compares, and the most of one id or day that are not dealt into blocks.
TASK_ROWS = 100_000
BLOCK_ROWS = 50_000


def person_of_each_record(records: DataFrame) -> DataFrame:
    """``records`` with ``persona``, the smallest ``riga`` of all records of the same person, and ``collegato``, whether there are others.

    Two records are linked if their names have the same normal form and they share
    a known id or the day of a known hire date. Within each such group it is
    enough to link all records to the first, so a common id or day makes no more
    links than it has records.
    """
    named = records
    for c in NAMES:
        named = add_spelling_form(named, c, f"_{c}")
    forms = [f"_{c}" for c in NAMES]
    named = materialize(named.withColumn("_giorno", F.col("data_assunzione").cast("date")))
    links = None
    for shared in ("id", "_giorno"):
        key = [*forms, shared]
        firsts = named.where(F.col(shared).isNotNull()).groupBy(*key).agg(F.min("riga").alias("a"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        found = named.join(firsts, key).select("a", F.col("riga").alias("b"))
        links = found if links is None else links.unionByName(found)
    persons = smallest_reachable(links).select(F.col("node").alias("riga"), F.col("component").alias("persona"))
    found = named.drop(*forms, "_giorno").join(persons, "riga", "left")
    return found.withColumn("collegato", F.col("persona").isNotNull()).withColumn("persona", F.coalesce("persona", "riga"))


def consolidated(records: DataFrame) -> DataFrame:
    """One row per ``persona``: names of the first record, every other column's first known value in load order."""

    def first_known(c: str) -> Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("riga"))).alias(c)

    columns = ("persona", "numero_record", "id", *NAMES, *KNOWN[1:])
    merged = records.where("collegato").groupBy("persona").agg(F.count(F.lit(1)).alias("numero_record"), *[F.min_by(c, "riga").alias(c) for c in NAMES], *[first_known(c) for c in KNOWN])
    # Most records are their person's only one and need no exchange.
    alone = records.where(~F.col("collegato")).withColumn("numero_record", F.lit(1).cast("bigint"))
    return merged.select(*columns).unionByName(alone.select(*columns))


def misspelled_pairs(records: DataFrame) -> DataFrame:
    """Pairs of records with the same id or hire day whose names are one or two typing errors apart.

    Every record is sent once for its id and once for its day. A task finds the near
    names among its records by an index of its own, so only records are
    exchanged. The records of an id or day that has very many are dealt into blocks, and
    every two blocks meet in a task.
    """
    day = F.unix_date(F.col("data_assunzione").cast("date"))
    keys = F.inline(F.array(*[F.struct(F.lit(by_day).alias("_by_day"), key.cast("bigint").alias("_key")) for by_day, key in ((False, F.col("id")), (True, day))]))
    sizes = records.select(keys).where("_key IS NOT NULL").groupBy("_by_day", "_key").agg(F.count(F.lit(1)).alias("n"))
    large = materialize(sizes.where(F.col("n") > BLOCK_ROWS).select("_by_day", "_key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("_blocks"), "n"))
    many, sent = large.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("n") * F.col("_blocks")), F.lit(0))).first()

    named = records
    for c in (*NAMES, "reparto"):
        named = add_spelling_form(named, c, f"_{c}")
    row = F.struct("riga", "id", day.alias("_day"), *NAMES, *[f"_{c}" for c in NAMES], "eta", "stipendio", "_reparto")
    keyed = named.select(row.alias("row"), keys).where("_key IS NOT NULL")
    keyed = lookup_join(keyed, large.drop("n"), ["_by_day", "_key"], rows=many).withColumn("block", F.pmod(F.xxhash64("row.riga"), F.coalesce("_blocks", F.lit(1))).cast("int"))
    keyed = keyed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)))
    place = F.xxhash64("_by_day", "_key", F.least("block", "_other"), F.greatest("block", "_other"))
    # Rows of one block meet where it is paired with itself; elsewhere only rows of different blocks do.
    keyed = keyed.select("row", "block", place.alias("place"), (F.col("block") != F.col("_other")).alias("across"), "_by_day")
    keyed = keyed.withColumn("row", F.col("row").withField("_by_day", F.col("_by_day"))).drop("_by_day")
    tasks = 1 + (2 * records.count() + sent) // TASK_ROWS
    kind = keyed.schema["row"].dataType.simpleString()
    # The two names as one text; the errors of both add up to those of the whole.
    dealt = keyed.repartition(tasks, "place").withColumn("text", F.concat_ws("\n", "row._cognome", "row._nome"))
    pairs = dealt.mapInArrow(near_rows, f"x {kind}, y {kind}")

    same_id = F.coalesce(F.col("x.id") == F.col("y.id"), F.lit(False))
    # A pair that shares both id and day is found twice; the id's finding stays.
    pairs = pairs.where(F.when(F.col("x._by_day"), ~same_id & (F.col("x._day") == F.col("y._day"))).otherwise(same_id))
    errors = F.levenshtein("x._nome", "y._nome") + F.levenshtein("x._cognome", "y._cognome")
    pairs = pairs.withColumn("errori", errors).where(F.col("errori").between(1, MOST_ERRORS))
    swap = F.col("x.riga") > F.col("y.riga")
    pairs = pairs.select("errori", F.when(swap, F.col("y")).otherwise(F.col("x")).alias("a"), F.when(swap, F.col("x")).otherwise(F.col("y")).alias("b"))
    equal = sum(F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(False)).cast("int") for c in ("eta", "stipendio", "_reparto"))
    return pairs.select(F.col("a.riga").alias("riga_a"), F.col("b.riga").alias("riga_b"), *[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in NAMES],
                        "errori", equal.cast("int").alias("campi_uguali"))
