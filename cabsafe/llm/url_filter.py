"""Judge URLs by a list of host and path rules, with a blocked Bloom filter before the exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path prefix, verdict.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Blocks of 64 bits in the filter, which bounds the broadcast to 16 bytes times this number.
BLOCKS = 1 << 16
BITS_PER_KEY = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or a URL without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _bits(key: Column) -> tuple[Column, Column]:
    """The block of a key and the mask of its bits there."""
    h = F.xxhash64(key, F.lit(7))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)), mask


def bloom_filter(keys: DataFrame) -> DataFrame:
    """At most ``BLOCKS`` rows (block, bits) for the column ``key``."""
    block, mask = _bits(F.col("key"))
    return keys.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, longest fitting rule and verdict for each page (page_id, url).

    ``rules`` has ``key`` (host, then path prefix) and ``verdict``. A rule fits its host and all
    subdomains if the path starts with the rule's. URLs that no rule fits are allowed.
    Of equally long rules the later in text order wins.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = rules.agg(F.collect_set(F.length(F.regexp_extract("key", "/.*$", 0))).alias("l"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = F.filter(F.col("lengths"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(fits, lambda n: F.concat(s, F.substring(F.col("path"), F.lit(1), n)))))
    tried = pages.withColumn("lengths", lengths.scalar()).select("page_id", F.explode(F.array_distinct(keys)).alias("key"))
    block, mask = _bits(F.col("key"))
    possible = (
        tried.withColumns({"block": block, "mask": mask})
        .join(F.broadcast(bloom_filter(rules)), "block")
        .where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
    )
    best = (
        possible.join(rules, "key").groupBy("page_id")
        .agg(F.max(F.struct(F.length("key").alias("n"), F.col("key"), F.col("verdict"))).alias("best"))
    )
    return pages.join(best, "page_id", "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
