"""Judging URLs by path rules and by a list of blocked hosts.

The list is held as a cascade of Bloom filters. The first encodes the listed
hosts; the second those unlisted hosts of the corpus that the first lets
through by mistake; the third the listed ones that the second lets through, and
so on until no mistake is left. Built over every host that the corpus holds, the
cascade answers exactly, and rows are judged by bit tests alone, without a join.

Everything is expressed in DataFrame functions. A null URL, or one without
``://``, has an empty host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.session import materialize

# Path rules: host (with all its subdomains), beginning of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Words in the names of hosts that sell or spread unwanted things.
UNWANTED_WORDS = ("casino", "cheap", "crack", "lottery", "malware", "pills", "porn", "spam", "torrent", "warez")

BITS_PER_HOST = 12
PROBES = 4
# The most bits one filter may have (8 MB); longer lists are joined instead.
MOST_BITS = 1 << 26


def host_of(url: Column) -> Column:
    """The part behind the first ``://`` up to a slash, question mark or hash sign, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part behind the host up to a question mark or hash sign."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` (host and path) and ``verdict``; null if none fits."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


@dataclass(frozen=True)
class BloomFilter:
    """``words`` has one row whose only column holds the filter's bits as an array of 64-bit numbers."""

    words: DataFrame
    bits: int
    seed: int


def _probe(key: Column, seed: int, nth: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(nth)), F.lit(bits))


def _build(keys: DataFrame, count: int, seed: int) -> BloomFilter:
    """A filter of the column ``host``."""
    bits = 64 * -(-max(1, count * BITS_PER_HOST) // 64)
    places = keys.select(F.explode(F.array(*[_probe(F.col("host"), seed, k, bits) for k in range(PROBES)])).alias("at"))
    places = places.select(F.expr("at div 64").alias("word"), F.expr("shiftleft(1L, CAST(at % 64 AS INT))").alias("mask"))
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("mask"))
    words = places.unionByName(empty).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    words = words.agg(F.array_sort(F.collect_list(F.struct("word", "mask"))).alias("all")).select(F.col("all.mask").alias("words"))
    return BloomFilter(materialize(words), bits, seed)


def _holds(bloom: BloomFilter, key: Column) -> Column:
    words = bloom.words.scalar()
    found = F.lit(True)
    for k in range(PROBES):
        at = _probe(key, bloom.seed, k, bloom.bits)
        found = found & (F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1)
    return found


def build_cascade(universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell listed from other hosts. ``universe`` holds each host once: ``host`` and ``listed``."""
    levels: list[BloomFilter] = []
    inside, outside = universe.where("listed"), universe.where("NOT listed")
    count = inside.count()
    while count:
        levels.append(_build(inside, count, len(levels)))
        mistaken = materialize(outside.where(_holds(levels[-1], F.col("host"))))
        inside, outside, count = mistaken, inside, mistaken.count()
    return levels


def in_cascade(levels: list[BloomFilter], host: Column) -> Column:
    """Whether a host of the cascade's universe is listed."""
    verdict = F.lit(len(levels) % 2 == 1)
    for depth in reversed(range(len(levels))):
        verdict = F.when(_holds(levels[depth], host), verdict).otherwise(F.lit(depth % 2 == 1))
    return verdict


def unwanted_hosts(hosts: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """The hosts (column ``host``) with an unwanted word in their name."""
    return hosts.where(F.col("host").rlike("|".join(words)))


def judge_urls(pages: DataFrame, blocked: DataFrame | None = None, key: str = "page_id", url: str = "url",
               rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Per page its key, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; without one, hosts in ``blocked`` (column
    ``host``) are blocked and others allowed. By default those with an unwanted
    word in their name are blocked.
    """
    rows = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = rows.select("host").distinct()
    blocked = (unwanted_hosts(hosts) if blocked is None else blocked.select("host")).distinct().withColumn("listed", F.lit(True))
    universe = materialize(hosts.join(blocked, "host", "left").select("host", F.coalesce("listed", F.lit(False)).alias("listed")))
    if universe.where("listed").count() * BITS_PER_HOST <= MOST_BITS:
        listed = in_cascade(build_cascade(universe), F.col("host"))
    else:
        rows = rows.join(universe, "host")
        listed = F.col("listed")
    rule = rule_of(F.col("host"), F.col("path"), rules)
    return rows.select(key, "host", "path", rule["rule"].alias("rule"),
                       F.coalesce(rule["verdict"], F.when(listed, "block").otherwise("allow")).alias("verdict"))
