"""URL filtering by host rules and a long list of single URLs.

A blocked Bloom filter of the listed URLs, of fixed size, lets possible hits
through to an exact hash join, which removes the false positives. All other
URLs skip the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host/path): a rule covers its host and all subdomains below the path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, fragment, query of a feed or referrer, ``.html`` or last slash."""
    path = F.regexp_replace(url_path(url), r"(\.html?|/)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike("^(utm_[a-z]+|ref)=")))
    asked = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), path, asked)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host and path, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, name in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = name.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def _bits(url: Column) -> list[Column]:
    """Two bits in each of a block's four 64-bit words."""
    second = F.xxhash64(url, F.lit(1))

    def bit(k: int) -> Column:
        place = F.shiftright(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(4)]


def bloom_blocks(listed: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The filter as a table of at most ``blocks`` rows of 256 bits, from a frame with a column ``_url_key``."""
    marked = listed.select(_block(F.col("_url_key"), blocks).alias("_block"), *(b.alias(f"_bits{i}") for i, b in enumerate(_bits(F.col("_url_key")))))
    return marked.groupBy("_block").agg(*(F.bit_or(f"_bits{i}").alias(f"_bits{i}") for i in range(4)))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict to every page.

    ``listed`` has a column ``url``; spellings of one page count as the same.
    A rule's verdict comes first. Without a rule, listed URLs are blocked and
    all others allowed. A null URL or one without ``://`` has empty parts and is
    allowed. Columns of the input named like an added one are replaced.
    """
    keys = listed.select(canonical_url(F.col("url")).alias("_url_key")).where("_url_key <> ''").distinct()
    parted = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parted = parted.withColumn("rule", rule).withColumn("verdict", verdict).withColumn("_url_key", canonical_url(F.col("url")))
    blocks = bloom_blocks(keys)
    tested = parted.withColumn("_block", _block(F.col("_url_key"), FILTER_BLOCKS)).join(F.broadcast(blocks), "_block", "left")
    passes = F.lit(True)
    for i, bits in enumerate(_bits(F.col("_url_key"))):
        passes = passes & (F.col(f"_bits{i}").bitwiseAND(bits) == bits)
    possible = F.col("verdict").isNull() & F.coalesce(passes, F.lit(False))
    columns = [*(c for c in pages.columns if c not in ("host", "path", "rule", "verdict")), "host", "path", "rule"]
    sure = tested.where(~possible).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    checked = tested.where(possible).drop("verdict").join(keys.withColumn("verdict", F.lit("block")), "_url_key", "left")
    return sure.unionByName(checked.select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict")))
