"""Link documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

The join is exact. Documents of one set are joined once. Two linked sets share one of the rarest
quarter of their shingles; lists of these that hold the same documents are kept once. Lists are first
joined with one leader each, and the sets that follow from a leader's answers are skipped when the rest
of the list is compared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabsafe.llm.steps import shuffles_dropped, stored

SHINGLE = 5
#: Most frequent shingles that the order of rarity knows; it decides speed only.
KNOWN_FREQUENT = 200_000
#: Shares of all shingles that are listed one after another, which divides the disk that listing takes.
SHARES = 2
#: Pairs of one document that are compared in one group; those of more partners are spread.
PARTNERS = 256
#: Bits that summarise a set before whole sets are compared.
PARITY_BITS = 1024
#: Bits of the filter that picks texts for the exact comparison; its false hits only cost time.
FILTER_BITS = 1 << 26
#: Bytes hashed at once; longer words count by their digest.
BLOCK = 1 << 16
TEXTS = 64
_FOLD = bytes(32 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_BASE = 0xD1342543DE82EF95
#: Mask of the place in a number that holds a size and a place.
_PLACE = (1 << 32) - 1


def _powers(base: int) -> np.ndarray:
    powers = np.full(2 * BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    for factor, shift in zip(_FACTORS[1:3], (np.uint64(29), np.uint64(32)), strict=True):
        x = (x ^ x >> shift) * factor
    return x ^ x >> np.uint64(31)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * _FACTORS[0])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each run of other bytes than spaces.

    A word's hash is the sum of its bytes' numbers times powers of a base, taken from running sums.
    """
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        last = data.rfind(b" ", at, end) + 1 or at
        block = data[at:end]
        if end - last > BLOCK:
            block = data[at:last] + hashlib.sha256(data[last:end]).hexdigest().encode()
        codes = np.frombuffer(block, np.uint8)
        edges = np.flatnonzero(np.diff(codes != 32, prepend=False, append=False))
        first, behind = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTES[codes] * _POWERS[: len(codes)], out=sums[1:])
        starts.append(first + at)
        hashes.append((sums[behind] - sums[first]) * _INVERSE[first])
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def _combined(h: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` word hashes."""
    n = len(h) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = (total ^ h[i : i + n]) * _FACTORS[i]
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting takes a third of the time of ``np.unique``, which hashes them first."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])]


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    A text of fewer than five words is one shingle; NULL and texts without words have none.
    """
    texts = list(texts)
    for at in range(0, len(texts), TEXTS):
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts[at : at + TEXTS]]
        starts, h = word_hashes(b" ".join(data).translate(_FOLD))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(d) + 1 for d in data])).tolist()
        runs = _combined(h, SHINGLE) if len(h) >= SHINGLE else h
        for low, high in zip(bounds, bounds[1:], strict=False):
            if high - low >= SHINGLE:
                yield _distinct(runs[low : high - SHINGLE + 1])
            else:
                yield _combined(h[low:high], high - low) if high > low else np.zeros(0, np.int64)


def _frequent(documents: DataFrame) -> np.ndarray:
    """The most frequent shingles from rarest to most frequent, by the counts of each batch."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *shingle_sets(batch.text)]), return_counts=True)
            yield pd.DataFrame({"h": values[counts > 3], "n": counts[counts > 3]})

    rows = documents.select("text").mapInPandas(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    top = rows.orderBy(F.desc("n"), "h").limit(KNOWN_FREQUENT).select("h").toPandas()
    return top.h.to_numpy(np.int64)[::-1]


def _rarest(own: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The rarest quarter of a set, from rarest to most frequent.

    ``known`` holds the frequent shingles in numeric order, with their ranks; all others are rarer.
    """
    size = len(own) - (3 * len(own) + 3) // 4 + 1 if len(own) else 0
    if not len(known):
        return own[:size]
    slot = np.minimum(np.searchsorted(known, own), len(known) - 1)
    frequent = known[slot] == own
    rare = own[~frequent]
    if len(rare) < size:
        rare = np.concatenate([rare, own[frequent][np.argsort(ranks[slot[frequent]])]])
    return rare[:size]


def _sets(documents: DataFrame) -> DataFrame:
    """doc_id, size n, fingerprint (a, b), parity bits and rarest shingles of each document's set."""
    frequent = _frequent(documents)
    order = np.argsort(frequent)
    shared = documents.sparkSession.sparkContext.broadcast((frequent[order], order + 1))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, own in zip(batch.doc_id, shingle_sets(batch.text), strict=True):
                odd = np.bincount(own & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
                bits = np.packbits(odd.astype(bool)).view(np.int64)
                rows.append((doc_id, len(own), int(own.sum()), int((own * own ^ own >> 7).sum()), bits, _rarest(own, *shared.value)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "a", "b", "odd", "rare"])

    return documents.select("doc_id", "text").mapInPandas(describe, "doc_id long, n int, a long, b long, odd array<long>, rare array<long>")


def _alike(pairs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Pairs (a, b) without those whose parity bits prove that their sets differ too much.

    Every shingle that only one set has flips one bit, so sets differ by at least as many shingles as bits.
    """
    of = lambda x: summaries.select(F.col("doc_id").alias(x), F.col("n").alias(f"n{x}"), F.col("odd").alias(f"odd{x}"))
    flipped = F.aggregate(F.zip_with("odda", "oddb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, k: total + k)
    return pairs.join(of("a"), "a").join(of("b"), "b").where(7 * flipped <= F.col("na") + F.col("nb")).select("a", "b").checkpoint()


def _packed(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """doc_id and compressed text of the documents in ``needed``, and of a few others that the filter lets through."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    # Bitmap buckets of 4096 bytes are counted from 1, for numbers from 1 on.
    maps = needed.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    # Collected at once, as the step behind an iterator may run after its shuffle files are dropped.
    for at, part in maps.collect():
        bits[(at - 1) * 4096 : at * 4096] = np.frombuffer(part, np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[(shared.value[batch.slot // 8] >> (batch.slot % 8).astype(np.uint8) & 1) == 1]
            packed = [zlib.compress((t or "").encode("utf-8", "surrogatepass"), 1) for t in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id.to_numpy(), "packed": pd.Series(packed, dtype=object)})

    return documents.select("doc_id", "text", slot.alias("slot")).mapInPandas(pack, "doc_id long, packed binary")


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Those pairs (a, b) whose compressed texts ``first`` and ``packed`` have similar enough sets."""
    for batch in batches:
        linked = []
        for at in range(0, len(batch), TEXTS):
            part = batch[at : at + TEXTS]
            texts = list({*part["first"], *part.packed})
            sets = dict(zip(texts, shingle_sets(zlib.decompress(t).decode("utf-8", "surrogatepass") for t in texts), strict=True))
            for x, y in zip(part["first"], part.packed, strict=True):
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                linked.append(100 * common >= 75 * (len(sets[x]) + len(sets[y]) - common))
        yield batch.loc[np.array(linked, bool), ["a", "b"]]


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose sets are similar enough.

    A document with many partners is copied once for every ``PARTNERS`` of them. Compressed texts go to the
    pairs and become sets there, as the hashes of a set take several times the space.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts")).checkpoint()
    left = _packed(documents, parts.select(F.col("a").alias("doc_id"))).withColumnRenamed("doc_id", "a").join(parts, "a")
    left = left.select("a", F.col("packed").alias("first"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
    spread = pairs.join(parts, "a").select("a", F.col("b").alias("doc_id"), (F.pmod(F.xxhash64("b"), "parts") + 1).cast("int").alias("part"))
    both = spread.join(_packed(documents, pairs.select(F.col("b").alias("doc_id"))), "doc_id").join(left, ["a", "part"])
    return both.select("a", F.col("doc_id").alias("b"), "first", "packed").mapInPandas(_linked, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as rows of doc_id and component_id.

    Each pass takes the smallest label among neighbours, then that label's own label.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.doc_id).groupBy(F.col("a").alias("doc_id")).agg(F.min("component_id").alias("near"))
        stepped = labels.join(near, "doc_id").select("doc_id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("new"))
        jump = stepped.select(F.col("doc_id").alias("new"), F.col("new").alias("far"))
        moved = stepped.join(jump, "new", "left").select("doc_id", "old", F.least("new", "far").alias("component_id")).checkpoint()
        labels = moved.drop("old")
        if moved.where("component_id != old").isEmpty():
            return labels


def _possible(x: Column, y: Column) -> Column:
    """Whether two sets can be similar, by their sizes and by what follows a shared shingle in both.

    Each number holds a set's size in its upper 32 bits and the shingle's place in the lower ones.
    """
    n, m = F.shiftright(x, 32), F.shiftright(y, 32)
    follow = F.least(n - x.bitwiseAND(_PLACE), m - y.bitwiseAND(_PLACE))
    return (7 * follow >= 3 * (n + m)) & (4 * F.least(n, m) >= 3 * F.greatest(n, m))


def _lists(sets: DataFrame, left_out: DataFrame) -> DataFrame:
    """Documents of each list with their place ``at`` and the leader that they may be similar to, if any.

    Lists of the same documents become one, with the places of their first shingle: the order of rarity
    is the same in all sets, so that shingle comes first in each. Should different lists share a number,
    they are joined as one longer list, which loses no pair.
    """
    merged = lambda rows: rows.groupBy("list", "doc_id").agg(F.min("at").alias("at"), F.max("leader").alias("leader"))
    # Each list is led by its first document; a list of one document links nothing.
    whole = Window.partitionBy("token").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lead = F.first(F.struct("doc_id", "at")).over(whole)
    members = F.bit_xor(F.xxhash64("doc_id")).over(whole)
    led_by = F.when((F.col("doc_id") != F.col("y.doc_id")) & _possible(F.col("at"), F.col("y.at")), F.col("y.doc_id"))
    # Each shingle's number holds the set's size in its upper 32 bits and the shingle's place in the lower ones.
    at = F.shiftleft(F.col("n").cast("long"), 32) + F.col("place")
    rare = sets.join(left_out, "doc_id", "left_anti").select("doc_id", "n", F.posexplode("rare").alias("place", "token"))
    distinct = rare.select("doc_id", "token", at.alias("at"))
    shares = []
    for share in range(SHARES):
        listed = distinct.where(F.pmod("token", F.lit(SHARES)) == share)
        shares.append(stored(merged(
            listed.select("doc_id", "at", lead.alias("y"), members.alias("members"), F.count("*").over(whole).alias("k")).where("k > 1")
            .select(F.xxhash64("y.doc_id", "members", "k").alias("list"), "doc_id", "at", led_by.alias("leader"))
        )))
    return merged(reduce(DataFrame.union, shares))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): set size and the smallest doc_id that links lead to.

    Documents without words, or without text, link with nothing.
    """
    with shuffles_dropped(documents.sparkSession):
        copies, groups = _classes(documents)
    return (
        copies.join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "first").alias("component_id"))
    )


def _classes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first document with each document's set, and the component of each of these that has links."""
    sets = _sets(documents).persist(StorageLevel.DISK_ONLY)
    own = sets.drop("rare").checkpoint()
    first = own.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("k")).where("k > 1").drop("k").checkpoint()
    copies = own.drop("odd").join(first, ["n", "a", "b"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")).checkpoint()
    # Stored as files, whose size tells Spark whether this list is short enough to broadcast.
    lists = _lists(sets, stored(copies.where("doc_id != first").select("doc_id"))).checkpoint()
    sets.unpersist()
    led = lists.where("leader is not null").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct().checkpoint()
    links = _verified(_alike(led, own), documents).checkpoint()
    groups = components(links)
    grouped = lists.drop("leader").join(groups, "doc_id", "left").withColumn("g", F.coalesce("component_id", "doc_id")).drop("component_id")
    mixed = grouped.groupBy("list").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).where("lo < hi").select("list")
    grouped = grouped.join(mixed, "list", "left_semi").checkpoint()
    across = grouped.alias("x").join(grouped.alias("y"), (F.col("x.list") == F.col("y.list")) & (F.col("x.g") < F.col("y.g")) & _possible(F.col("x.at"), F.col("y.at")))
    pairs = across.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct().join(led, ["a", "b"], "left_anti").checkpoint()
    return copies, components(links.union(_verified(_alike(pairs, own), documents)))
