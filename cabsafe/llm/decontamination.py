"""Find passages of benchmark items in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW_WORDS = 10
#: Benchmark text that one automaton holds; a larger benchmark is refused, so that every task fits.
MAX_BENCHMARK_CHARS = 50_000_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z lower-cased and every other character, and so every offset, kept."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def windows(text: str | None, size: int = WINDOW_WORDS) -> list[tuple[str, ...]]:
    """The runs of ``size`` words of an item; a shorter item is one window, one without words none."""
    words = WORD.findall(lower_ascii(text or ""))
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def passage_matcher(benchmark: DataFrame, size: int = WINDOW_WORDS):
    """A column function that finds the windows of ``benchmark`` (item_id, text) in a text.

    It returns a struct of ``n_words``, ``n_hit`` (words inside any match), ``items`` (ids of matching
    items) and ``spans`` (start and end offsets of merged matches in the original text). NULL and
    empty texts have no words; items that are NULL or have no words match nothing; repeated items
    each count.
    """
    spark = benchmark.sparkSession
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if chars > MAX_BENCHMARK_CHARS:
        raise ValueError(f"benchmark has {chars} characters; match it in parts of {MAX_BENCHMARK_CHARS}")
    patterns: dict[str, tuple[int, set[int]]] = {}
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        for window in windows(text, size):
            patterns.setdefault(f" {' '.join(window)} ", (len(window), set()))[1].add(item_id)
    shared = spark.sparkContext.broadcast(patterns)

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for pattern, value in shared.value.items():
            automaton.add_word(pattern, value)
        if len(automaton):
            automaton.make_automaton()
        for texts in batches:
            yield pd.DataFrame([_match(automaton, text) for text in texts], columns=["n_words", "n_hit", "items", "spans"])

    schema = "n_words long, n_hit long, items array<long>, spans array<struct<start: int, end: int>>"
    return F.pandas_udf(found, schema)


def _match(automaton, text: str | None) -> tuple[int, int, list[int], list[dict]]:
    low = lower_ascii(text or "")
    words = WORD.findall(low)
    if not words or not len(automaton):
        return len(words), 0, [], []
    matches = list(automaton.iter(f" {' '.join(words)} "))
    if not matches:
        return len(words), 0, [], []
    ends = np.cumsum([len(w) + 1 for w in words])
    hit = np.zeros(len(words) + 2, bool)
    items: set[int] = set()
    for end, (length, ids) in matches:
        last = int(np.searchsorted(ends, end))
        hit[last - length + 2 : last + 2] = True
        items |= ids
    edges = np.flatnonzero(np.diff(np.append(hit, False)))
    at = [m.span() for m in WORD.finditer(low)]
    spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return len(words), int(hit.sum()), sorted(items), spans


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with its word count, hit words, matching items and a digest of these."""
    found = documents.select("doc_id", passage_matcher(benchmark)("text").alias("m"))
    return found.select(
        "doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("long").alias("n_items"),
        items_digest(F.col("m.items")).alias("items_sha256"), (F.col("m.n_hit") > 0).alias("contaminated"), "m.spans",
    )


def items_digest(items: Column) -> Column:
    """SHA-256 of the ids, sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ","), 256)
