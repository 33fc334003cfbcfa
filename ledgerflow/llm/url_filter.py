"""Judges URLs by host and path rules and by a list of blocked URLs.

The list is tested in two steps.  A blocked Bloom filter, in which all bits of
a URL lie in one 64-bit word, lets the possible hits through; an exact join
with the list removes the false ones.  The filter has at most ``MAX_WORDS`` words,
enough for ten million URLs, so its broadcast has a bound: a longer list lets
more URLs through to the join, with the same result.

A URL that is null or has no ``://`` has an empty host and path; it fits no
rule, is not listed, and is allowed.  Repeated URLs are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the largest filter: 16 MB, and as much for their places.
MAX_WORDS = 1 << 21

#: Listed URLs per word, and bits that each sets.
URLS_PER_WORD, BITS = 5, 4

#: Query parameters that tell where a reader came from, not what is shown.
TRACKING = r"^(?:utm_[^=]*|ref|fbclid|gclid)(?:=|$)"


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and default port, path without a last slash, and
    the sorted query without tracking parameters.  Null where there is no host."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike(TRACKING)))
    address = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(host != "", F.when(F.size(kept) > 0, F.concat(address, F.lit("?"), F.array_join(kept, "&"))).otherwise(address))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    by_length = sorted(rules, key=lambda rule: len(rule.host + rule.path), reverse=True)
    fits = [((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
            for rule in by_length]
    return F.coalesce(*(F.when(fit, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
                        for fit, rule in zip(fits, by_length)), F.lit(None).cast("struct<rule:string,verdict:string>"))


def _bits(url: Column) -> Column:
    """The bits that a URL sets in its word: six bits of a hash for each."""
    own = F.xxhash64(url, F.lit("bits"))
    return reduce(lambda a, b: a.bitwiseOR(b), (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(own, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
        for k in range(BITS)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and the
    ``verdict``: the rule's, else ``block`` for a listed URL and ``allow`` for
    any other.  ``listed`` has a column of the same name with URLs to block.
    Input columns with the names of added ones are replaced."""
    others = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    blocked = listed.select(canonical_url(F.col(url)).alias("_canonical")).where("_canonical IS NOT NULL").distinct()
    words = min(MAX_WORDS, 1 + blocked.count() // URLS_PER_WORD)
    word = F.pmod(F.xxhash64("_canonical"), F.lit(words)).alias("_word")
    bloom = blocked.groupBy(word).agg(F.bit_or(_bits(F.col("_canonical"))).alias("_set"))
    judged = (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_canonical": canonical_url(F.col(url))})
              .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("_word", word))
    bits = _bits(F.col("_canonical"))
    tested = judged.join(F.broadcast(bloom), "_word", "left").withColumn(
        "_possible", F.coalesce(F.col("_rule").isNull() & (F.col("_set").bitwiseAND(bits) == bits), F.lit(False)))
    passed = tested.where("_possible").join(blocked.withColumn("_listed", F.lit(True)), "_canonical", "left")
    result = tested.where("NOT _possible").withColumn("_listed", F.lit(None).cast("boolean")).unionByName(passed)
    own = F.when(F.col("_listed"), "block").otherwise("allow")
    return result.select(*others, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce(F.col("_rule.verdict"), own).alias("verdict"))
