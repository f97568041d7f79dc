"""Collocations: phrases of two to five words that occur together far more often than their parts suggest.

Texts are cut into overlapping chunks wherever the words themselves call for it, so that repeated
passages give equal chunks. N-grams are counted inside the distinct chunks, weighted by how often each
chunk occurs; the words that two chunks share are counted in the later one only.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsafe.llm.steps import shuffles_dropped, stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

#: ASCII letters lowered, tabs as blanks, and each character that ends a piece as the stand-alone token ``END``.
END = b"."
_NORMAL = bytes.maketrans(bytes(range(65, 91)) + b"\t,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + END * 9)
BLANK = 32
#: One window of words in so many ends a chunk.
CHUNK_WORDS = 48
#: Texts cut at once.
CUT_TEXTS = 256
#: Bits of the filter of frequent phrases, a fixed 8 MB at every size of the corpus.
FILTER_BITS = 1 << 26
#: Marks of pairs, so many that few pairs share one.
PAIR_MARKS = 1 << 40
#: Bytes of chunks counted at once.
PORTION_BYTES = 24 << 20
_HASH_STEP = 0x5851F42D
_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)


def normal_text(text: str) -> bytes:
    """Words and piece ends of a text, each with one blank behind it."""
    return b" ".join([*text.encode().translate(_NORMAL).replace(END, b" . ").split(), b""])


def chunk_starts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places where a chunk starts: the ``first`` words of texts, and every window of words whose hash is a trigger.

    A window is one word shorter than the longest phrase, and belongs to the chunk before it as well.
    """
    width = MAX_WORDS - 1
    mixed = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(mixed)]
    starts = np.zeros(len(hashes), bool)
    starts[: len(mixed)] = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) < np.uint64(2**32 // CHUNK_WORDS)
    for i in range(1, width):  # windows that reach into the next text
        starts[np.maximum(first - i, 0)] = False
    starts[first] = True
    return np.flatnonzero(starts)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, CUT_TEXTS) for whole in batches for at in range(0, whole.num_rows, CUT_TEXTS)):
        texts = [normal_text(text or "") for text in batch["text"].to_pylist()]
        data = b"".join(texts)
        if not data:
            continue
        letters = np.frombuffer(data, np.uint8)
        begins = np.concatenate([[0], np.flatnonzero(letters == BLANK) + 1])  # of each word, and the end of the last
        text_ends = np.searchsorted(begins, np.cumsum([len(text) for text in texts]))
        filled = np.flatnonzero(np.diff(text_ends, prepend=0))
        starts = chunk_starts(np.add.reduceat(_BYTE_HASHES[letters], begins[:-1]), np.concatenate([[0], text_ends[filled[:-1]]]))
        text_of = np.searchsorted(text_ends, starts, "right")
        ends = np.minimum(np.append(starts[1:], len(begins) - 1) + MAX_WORDS - 1, text_ends[text_of])
        chunks = [data[start:end] for start, end in zip(begins[starts].tolist(), (begins[ends] - 1).tolist())]
        owned = np.diff(starts, append=len(begins) - 1).astype(np.int32)
        yield pa.record_batch([batch["lang"].take(pa.array(text_of)), pa.array(chunks, pa.binary()), pa.array(owned)], ["lang", "chunk", "owned"])


def chunk_dictionary(documents: DataFrame) -> DataFrame:
    """Distinct chunks of each language: the chunk, the number of leading words that are its own, its occurrences."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_parse, "lang string, chunk binary, owned int")
    return chunks.groupBy("lang", "chunk", "owned").agg(F.count(F.lit(1)).alias("times"))


class Portion(NamedTuple):
    """Chunks of one language, one after the other; word number 0 ends a piece or chunk."""

    lang: str
    words: pa.Array
    #: By place: the word's number, whether it belongs to its chunk alone, and how often the chunk occurs.
    codes: np.ndarray
    owned: np.ndarray
    times: np.ndarray

    def marks(self, n: int) -> np.ndarray:
        """A hash of the ``n`` words from each place on."""
        step = 1 << 16
        parts = (self.words.slice(at, step).to_pylist() for at in range(0, len(self.words), step))
        hashes = np.fromiter((zlib.crc32(word) for part in parts for word in part), np.int64, len(self.words))[self.codes]
        marks = np.full(len(hashes), zlib.crc32(self.lang.encode()))
        for i in range(n):
            marks = marks * _HASH_STEP + np.roll(hashes, -i)
        return marks

    def frequent(self, n: int, table: np.ndarray | None) -> np.ndarray:
        """Whether the ``n`` words from each place on are a phrase, and one in the filter of frequent ones."""
        good = self.codes > 0
        for i in range(1, n):
            good[:-i] &= self.codes[i:] > 0
        if table is not None:
            slots = self.marks(n) % FILTER_BITS
            good &= table[slots >> 3] >> (slots & 7) & 1 > 0
        return good

    def phrases(self, at: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each of the places on."""
        return pc.binary_join_element_wise(*(self.words.take(pa.array(self.codes[at + i])) for i in range(n)), b" ")


def _portion(lang: str, parts: list[pa.RecordBatch]) -> Portion:
    rows = pa.Table.from_batches(parts)
    chunks = rows["chunk"].to_pylist()
    data = b" ".join([END, b" . ".join(chunks), *[END] * MAX_WORDS, b""])
    offsets = np.concatenate([[0], np.flatnonzero(np.frombuffer(data, np.uint8) == BLANK) + 1])
    tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    lengths = np.array([1, *(chunk.count(b" ") + 2 for chunk in chunks), MAX_WORDS - 1])
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    owned, times = (np.repeat(np.pad(rows[c].to_numpy(), 1), lengths) for c in ("owned", "times"))
    return Portion(lang, pc.binary_slice(tokens.dictionary.cast(pa.binary()), 0, -1), tokens.indices.to_numpy().astype(np.int64), place < owned, times)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """Chunks gathered by language, in portions of bounded size."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            held[lang].append(batch.filter(pc.equal(batch["lang"], lang)))
        size += batch.nbytes
        if size >= PORTION_BYTES:
            while held:
                yield _portion(*held.popitem())
            size = 0
    while held:
        yield _portion(*held.popitem())


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys by the same number, and a place where each number stands."""
    numbers = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    place = np.zeros(numbers.max(initial=-1) + 1, np.int64)
    place[numbers] = np.arange(len(numbers))
    return numbers, place


def count_phrases(dictionary: DataFrame, shortest: int, longest: int, known: int = 1, frequent: np.ndarray | None = None) -> DataFrame:
    """Occurrences of the phrases of ``shortest`` to ``longest`` words: lang, phrase, times.

    ``frequent`` is a filter of the frequent phrases of ``known`` words, at most ``shortest``; a phrase with a
    rarer one inside is left out, as it is at least as rare. Among single words, the empty phrase counts all.
    """
    table = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            good = portion.frequent(known, table.value)
            at = np.flatnonzero(portion.owned & good)
            ids = np.zeros(len(at), np.int64)
            counted = [(pa.array([b""]), np.array([portion.times[at].sum()]))] if shortest == 1 else []
            for n in range(1, longest + 1):
                kept = good[at + max(0, n - known)]
                at, ids = at[kept], ids[kept]
                ids, place = _numbered(ids << 32 | portion.codes[at + n - 1])
                if n >= shortest:
                    counted.append((portion.phrases(at[place], n), np.bincount(ids, portion.times[at]).astype(np.int64)))
            for phrases, times in counted:
                yield pa.record_batch([pa.repeat(portion.lang, len(times)), phrases, pa.array(times)], ["lang", "phrase", "times"])

    counted = dictionary.mapInArrow(count, "lang string, phrase binary, times long")
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("times").alias("times"))


def frequent_pairs(dictionary: DataFrame, words: np.ndarray, min_count: int) -> np.ndarray:
    """A filter of the pairs of words that occur ``min_count`` times, from a filter of such words.

    Pairs are counted by a hash, as most are rare and need not be spelled out. Pairs that share one
    only let a rare pair pass, so whoever uses the filter counts what it lets through.
    """
    table = dictionary.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            good = portion.frequent(1, table.value)
            at = np.flatnonzero(portion.owned & good & np.roll(good, -1))
            marks = portion.marks(2)[at] % PAIR_MARKS
            ids, place = _numbered(marks)
            yield pa.record_batch([pa.array(marks[place]), pa.array(np.bincount(ids, portion.times[at]).astype(np.int64))], ["mark", "times"])

    counted = dictionary.mapInArrow(count, "mark long, times long").groupBy("mark").agg(F.sum("times").alias("times"))
    return _bit_table(counted.where(F.col("times") >= min_count).select(F.col("mark") % FILTER_BITS))


def _slot(lang: Column, phrase: Column) -> Column:
    """The bit of a phrase in the filter; ``Portion.marks`` computes the same from word hashes."""
    start = F.crc32(lang.cast("binary")) % FILTER_BITS
    return F.aggregate(F.split(phrase, " "), start, lambda h, w: (h * _HASH_STEP + F.crc32(w.cast("binary"))) % FILTER_BITS)


def _bit_table(slots: DataFrame) -> np.ndarray:
    slot = F.col(slots.columns[0]) + 1  # Spark's bitmaps count from 1
    parts = slots.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in parts.collect():
        table[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def frequent_filter(counted: DataFrame) -> np.ndarray:
    """A bit table that holds every given phrase, and few others; its size is fixed."""
    return _bit_table(counted.select(_slot(F.col("lang"), F.col("phrase")).alias("slot")))


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to five words that occurs ``min_count`` times in its language: lang, phrase, times.

    The row with the empty phrase has the number of all words of the language.
    """
    dictionary = stored(chunk_dictionary(documents))

    def frequent(counted: DataFrame) -> DataFrame:
        return stored(counted.where((F.col("times") >= min_count) | (F.col("phrase") == "")))

    words = frequent(count_phrases(dictionary, 1, 1))
    pairs = frequent_pairs(dictionary, frequent_filter(words), min_count)
    return words.unionByName(frequent(count_phrases(dictionary, 2, MAX_WORDS, 2, pairs)))


def _parts(low: Column, high: Column) -> Column:
    """Words ``low`` to ``high`` of the phrase, counted from 1."""
    return F.array_join(F.slice("words", low, high - low + 1), " ")


def strongest(counted: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language among frequent ones; see ``collocations``."""
    phrases = counted.where("phrase != ''")
    candidates = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).withColumnRenamed("times", "a")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", _parts(F.lit(1), F.col("k")).alias("left"), _parts(F.col("k") + 1, F.size("words")).alias("right")
    )
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    # A language may hold most phrases, so each share of them meets its own copy of the total.
    shares = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.hash("phrase"), F.lit(shares)).alias("share")
    totals = counted.where("phrase = ''").select("lang", F.col("times").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    score = F.expr("(1000 * cast(a AS decimal(19)) * cast(n AS decimal(19))) div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    scored = (
        cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).select("*", share).join(totals, ["lang", "share"])
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )

    start, length = F.col("start"), F.col("length")
    inner = (
        candidates.withColumn("length", F.explode(F.expr("filter(sequence(1, size(words)), n -> n > 1 AND n < size(words))")))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)))
        .groupBy("lang", _parts(start, start + length - 1).alias("phrase"))
        .agg(F.max("a").alias("within"))
    )
    left = scored.join(inner, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")

    # Each share of a language is cut to its first rows before the whole language is ranked.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = left.select("*", share)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts of its weakest cut do, ``n``
    the number of all words, and the score floor(1000 a n / (l r)). A phrase that only ever occurs inside a
    longer frequent one is left out. NULL texts are empty, a NULL language counts as ``und``, and repeated
    documents count each time.
    """
    with shuffles_dropped(documents.sparkSession):
        counted = frequent_phrases(documents, min_count)
    return strongest(counted, top)
