"""Judging URLs against host and path rules with a Bloom filter cascade.

A Bloom filter of the listed keys lets a few unlisted keys pass.  Because the
corpus's complete set of keys can be scanned, those false positives are known:
the next level encodes them, the level after that encodes the listed keys that
wrongly pass there, and so on until a level has no false positives.  The first
level that rejects a key then gives its exact membership, for every key of the
corpus, by bit tests alone.  The first level's size follows the number of rules
and the logarithm of the corpus; later levels halve.

A rule is a host (with its subdomains) and a path prefix.  Rules come in few
shapes (labels in the host, characters in the path), so a URL has one candidate
key per shape, and the longest listed candidate decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class _Level:
    """One Bloom filter: ``bits`` positions, ``hashes`` per key, packed in longs."""

    def __init__(self, keys: DataFrame, number: int, n: int, rate: float):
        self.number = number
        self.hashes = max(1, round(-math.log2(rate)))
        self.bits = max(64, math.ceil(n * self.hashes / math.log(2)))
        position = F.explode(F.array(*self._positions(F.col("key")))).alias("at")
        words = (
            keys.select(position)
            .groupBy(F.floor(F.col("at") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("set"))
        )
        packed = [0] * math.ceil(self.bits / 64)
        for row in words.toLocalIterator():
            packed[row["word"]] = row["set"]
        self.packed = F.split(F.lit(",".join(map(str, packed))), ",").cast("array<bigint>")

    def _positions(self, key: Column) -> list[Column]:
        first, second = F.xxhash64(F.lit(self.number), key), F.xxhash64(key, F.lit(self.number))
        return [F.pmod(F.pmod(first, F.lit(self.bits)) + i * F.pmod(second, F.lit(self.bits)), F.lit(self.bits)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        result = F.lit(True)
        for at in self._positions(key):
            word = F.element_at(self.packed, (F.floor(at / 64) + 1).cast("int"))
            result = result & (F.getbit(word, (at % 64).cast("int")) == 1)
        return result


def bloom_cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """Exact membership in ``listed`` for every key of ``universe``, as a column expression.

    Both have one string column ``key``.  Only false positives are ever gathered
    or compared; their expected number stays below the number of listed keys.
    """
    inside = listed.select("key").where(F.col("key").isNotNull()).distinct().persist()
    outside = universe.select("key")
    n = inside.count()
    n_outside = outside.agg(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, math.sqrt(0.5) * n / max(1, n_outside))
    levels: list[_Level] = []
    while n:
        level = _Level(inside, len(levels), n, rate)
        passing = outside.where(level.passes(F.col("key"))).distinct()
        if not levels:
            passing = passing.join(inside, "key", "left_anti")
        inside, outside, rate = passing.persist(), inside, 0.5
        n = inside.count()
        levels.append(level)

    def member(key: Column) -> Column:
        result = F.lit(len(levels) % 2 == 1)
        for i in reversed(range(len(levels))):
            result = F.when(~levels[i].passes(key), F.lit(i % 2 == 1)).otherwise(result)
        return result

    return member


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` has ``host``, ``path`` and ``action``.  A rule fits its host and all
    subdomains if the path starts with the rule's; the longest fitting rule gives
    the verdict.  A URL that no rule fits is not listed, so it is allowed.  A null
    URL, or one without ``://``, has an empty host and path.
    """
    rules = rules.select("host", "path", "action", F.concat("host", "path").alias("key")).persist()
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    candidates = F.array_distinct(
        F.array(*[F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["chars"])) for s in shapes])
        if shapes
        else F.array().cast("array<string>")
    )
    columns = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*columns, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = split.select(F.explode(candidates).alias("key"))
    is_rule = bloom_cascade(rules, keys)
    is_block = bloom_cascade(rules.where("action = 'block'"), rules)
    fitting = F.filter(candidates, is_rule)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    return split.withColumn("rule", longest).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & is_block(F.col("rule")), "block").otherwise("allow")
    )
