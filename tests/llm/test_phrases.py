"""Collocations against counting every phrase one by one."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabsafe.llm import phrases
from tests.llm.odd import ODD_SCHEMA, odd_documents

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_collocations(rows, min_count, top):
    times, found = defaultdict(Counter), []
    for lang, text in rows:
        counts = times["und" if lang is None else lang]
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^ \t]+", piece))
            for n in range(1, 6):
                counts.update(words[i : i + n] for i in range(len(words) - n + 1))
    for lang, counts in times.items():
        total = sum(a for p, a in counts.items() if len(p) == 1)
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        within = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    within[p[i : i + n]] = max(within[p[i : i + n]], a)
        scored = []
        for p, a in candidates.items():
            if within[p] < a:
                parts = [(counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
                score, k = min((1000 * a * total // (left * right), k) for k, (left, right) in enumerate(parts))
                scored.append((" ".join(p), a, *parts[k], total, score))
        scored.sort(key=lambda r: (-r[-1], -r[1], r[0].encode()))
        found += [(lang, i + 1, *r) for i, r in enumerate(scored[:top])]
    return sorted(found)


@pytest.mark.parametrize(("min_count", "top"), [(100, 2000), (5, 30)])
def test_equals_counting_every_phrase(spark, data_dir, min_count, top):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    documents = documents.unionByName(spark.createDataFrame(odd_documents(), ODD_SCHEMA), allowMissingColumns=True)
    expected = plain_collocations([(r.lang, r.text) for r in documents.collect()], min_count, top)
    assert expected and sorted(map(tuple, phrases.collocations(documents, min_count, top).collect())) == expected


def test_chunks_cover_each_word_once_and_repeat_with_the_text(spark):
    words = [f"w{i}" for i in np.random.default_rng(1).integers(0, 10**6, 5000)]
    rows = phrases.chunk_dictionary(spark.createDataFrame([(" ".join(words), "en"), (" ".join(["other", *words]), "en")], "text string, lang string")).collect()
    assert sum(r.owned * r.times for r in rows) == 10_001
    assert sum(r.times == 2 for r in rows) >= len(rows) - 3 > 50


def test_chunks_do_not_depend_on_neighbouring_texts(spark):
    words = [f"w{i}" for i in np.random.default_rng(2).integers(0, 10**6, 3000)]
    texts = [" ".join(words[:1500]), None, "", "one", " ".join(words[1500:]), "two words", " . "]

    def chunks(*texts):
        rows = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").coalesce(1)
        return sorted((r.chunk, r.owned) for r in phrases.chunk_dictionary(rows).collect())

    assert chunks(*texts) == sorted(chunk for text in texts for chunk in chunks(text))


def test_rare_pairs_of_frequent_words_are_not_spelled_out(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [(f"{a} {b}.", "en") for a in words for b in words] + [("w1 w2 w3", "en")] * 9 + [("w1 w2", "de")] * 9
    dictionary = phrases.chunk_dictionary(spark.createDataFrame(texts, "text string, lang string").repartition(3)).cache()
    frequent = phrases.frequent_filter(phrases.count_phrases(dictionary, 1, 1).where("times >= 9 AND phrase != ''"))
    pairs = phrases.frequent_pairs(dictionary, frequent, 10)
    assert np.unpackbits(pairs).sum() == 2
    counted = phrases.count_phrases(dictionary, 2, 5, 2, pairs).collect()
    assert sorted(map(tuple, counted)) == [("en", "w1 w2", 10), ("en", "w1 w2 w3", 9), ("en", "w2 w3", 10)]


def test_scores_past_64_bits(spark):
    rows = [("en", "a b", 4 * 10**12), ("en", "a", 5 * 10**12), ("en", "b", 6 * 10**12), ("en", "", 10**14)]
    counted = spark.createDataFrame(rows, "lang string, phrase string, times long")
    row = phrases.strongest(counted, 10).first()
    assert row.score == 1000 * rows[0][2] * rows[3][2] // (rows[1][2] * rows[2][2])


def test_frequent_filter_holds_what_it_was_given(spark):
    counted = spark.createDataFrame([("en", f"w{i} x{i}") for i in range(500)], "lang string, phrase string")
    table = phrases.frequent_filter(counted)
    assert len(table) * 8 == phrases.FILTER_BITS and 490 <= np.unpackbits(table).sum() <= 500


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], ODD_SCHEMA)).isEmpty()
