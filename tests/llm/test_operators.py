"""Corpus operators against plain versions over small tables; all odd rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabsafe.llm import decontamination, jobs, language, pieces, quality, set_join, token_counts, toxicity, training_order, url_filter, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts(data_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/sf0.001/documents.parquet").to_pydict()
    rows = [(i, t, lang, s) for i, t, lang, s in zip(table["doc_id"], table["text"], table["lang"], table["source"], strict=True)]
    base = rows[3][1]
    return rows + [
        (10_001, None, None, None), (10_002, "", "en", "x"), (10_003, " \n ", None, "x"), (10_004, "Two words", "en", None),
        (10_005, "two WORDS", "de", "x"), (10_006, base, "en", "x"), (10_007, base + " end", "en", "x"), (10_008, "1234 ▁ <s> \u00a0é", None, "x"),
    ]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {}
    for i, text, *_ in texts:
        words = WORD.findall(decontamination.lower_ascii(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()}
    assert found == {i: (len(sets[i]), find(i)) for i in ids}


def test_near_duplicates_cut_each_text_into_shingles_twice(spark, monkeypatch):
    """Once to count shingles, and once for all that the join needs of a set, while nothing is alike."""
    read, cut = spark.sparkContext.accumulator(0), set_join.shingle_sets

    def counted(texts):
        texts = list(texts)
        read.add(len(texts))
        return cut(texts)

    monkeypatch.setattr(set_join, "shingle_sets", counted)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(40)), None, None) for i in range(30)]
    assert set_join.near_duplicates(spark.createDataFrame(rows, DOCS)).where("doc_id = component_id").count() == 30
    assert read.value == 60


def test_near_duplicates_keep_repeated_ids_and_texts_without_words(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text, None, None), (1, text, None, None), (2, f"{text} end", None, None), (3, None, None, None), (4, " ", None, None), (4, " ", None, None)]
    found = set_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, found)) == [(1, 36, 1), (1, 36, 1), (2, 37, 1), (3, 0, 3), (4, 0, 4), (4, 0, 4)]


def test_rarest_shingles_come_first():
    own, known = np.arange(10, 18), np.array([11, 12, 13, 14, 15, 16, 17])
    assert set_join._rarest(own, known, np.array([7, 6, 5, 4, 3, 2, 1])).tolist() == [10, 17, 16]
    assert set_join._rarest(own, known[:0], known[:0]).tolist() == [10, 11, 12]
    assert set_join._rarest(own[:0], known, known).tolist() == []


def test_contamination_equals_brute_force(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = next(t for _, t, *_ in texts if t and len(word.findall(t)) > 60)
    items = [(1, " ".join(long.split()[5:25])), (10, "two words"), (2, None), (3, "?!"), (4, "TWO, words")]
    patterns = [(i, w) for i, t in items for w in decontamination.windows(t)]
    expected = {}
    for doc_id, text, *_ in texts:
        words, hit, ids = word.findall(decontamination.lower_ascii(text or "")), set(), set()
        for i, w in patterns:
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k : k + len(w)]) == w:
                    hit |= set(range(k, k + len(w)))
                    ids.add(i)
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected[doc_id] = (len(words), len(hit), len(ids), digest, bool(hit))
    rows = decontamination.contamination(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == expected
    assert any(v[4] for v in expected.values())
    spans = {r.doc_id: r.spans for r in rows}[10_005]
    assert [(s.start, s.end) for s in spans] == [(0, 9)]


def test_quality_measures_equal_brute_force(texts):
    for _, text, *_ in texts:
        words = WORD.findall(text or "")
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] if len(words) < 2000 else []
        twice = {g for g in grams if grams.count(g) > 1} if len(set(grams)) < len(grams) else set()
        covered = {i + k for i, g in enumerate(grams) if g in twice for k in range(5)}
        found = quality.measures(text)
        assert found[0] == len(words) and found[1] == sum(map(len, words))
        if grams or len(words) < 5:
            assert found[4] == len(covered)


def test_hosts_that_mostly_fail_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(20))
    rows = [(i, "short", "en", "bad") for i in range(200)] + [(999, good, "en", "bad")] + [(1000 + i, good, "en", f"h{i % 9}") for i in range(300)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept[999] and all(kept[1000 + i] for i in range(300))


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_CHARS", 700)
    large = "é\r\n\r\nWARC/1.0\r\n<p>" * 200
    pages = [(1, "http://a/", large), (2, None, large), (3, "http://b/\r\nx", None), (4, "u", "small"), (5, "u", "small"), (6, "u", large + "\r\n"), (7, "u", large)]
    marked = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    opening = warc.write_archives(marked, f"{tmp_path}/archive")
    rows = {r.page_id: tuple(r)[1:] for r in warc.payload_digests(warc.read_chunks(spark, f"{tmp_path}/archive", opening)).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers = 7 if page_id in (1, 2) else None
        assert rows[page_id] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers)


def test_url_rules(spark):
    urls = ["http://www.example.org/es/3", "http://EXAMPLE.org/en/12?x", "http://a.example.com/fr/", "http://a.example.com/de/1#t", "http://example.net/de/", "no url", None, "http://org", "x://org/"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), spark.createDataFrame(url_filter.RULES, "key string, verdict string"))
    found = {r.page_id: (r.rule, r.verdict) for r in rows.collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]


def test_languages_on_held_out_texts(spark, texts):
    frame = spark.createDataFrame(texts, DOCS)
    models = language.fit_languages(frame.where("doc_id % 2 = 0"))
    judged = [(lang, *models.predict(text)) for i, text, lang, _ in texts if i % 2 and i < 10_000 and text and len(text) > 50]
    assert np.mean([lang == found for lang, found, *_ in judged]) > 0.97
    assert models.predict(None)[0] == models.predict("12 ?")[0] == models.predict("½ ² ① Ⅷ")[0] == "und"


def test_texts_of_a_language_left_out_are_rejected(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) > 100 and lang is not null")
    rows = [(r.lang, r.text) for r in documents.where("doc_id % 2 = 1").collect()]
    for left_out in sorted({lang for lang, _ in rows}):
        models = language.fit_languages(documents.where(F.col("lang") != left_out).where("doc_id % 2 = 0"))
        rejected = {foreign: np.mean([models.predict(t)[2] for lang, t in rows if (lang == left_out) == foreign]) for foreign in (True, False)}
        assert rejected[True] > 0.9 and rejected[False] < 0.02


def test_language_models_learn_from_all_distinct_whole_texts(spark):
    late = "abc " * 1500 + "xyz"
    rows = [(i, "the same", "en", None) for i in range(900)] + [(1000 + i, f"{late} {i}", "en", None) for i in range(5)] + [(2000, "the same", "de", None)]
    frame = spark.createDataFrame(rows, DOCS)
    assert sorted(r.doc_id for r in language.distinct_texts(frame).collect()) == [0, *range(1000, 1005), 2000]
    models = language.fit_languages(frame)
    assert int(language._grams(language._codes("xyz"))[2]) in models.tables[0][0]
    assert models.predict("xyz xyz")[0] == "en" and np.isfinite(models.limits).all()


def test_toxic_texts_on_held_out_labels(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}r" for i in range(300)]
    rng = np.random.default_rng(1)
    rows = []
    for i in range(900):
        text = list(rng.choice(words, 30))
        if i % 5 == 0:
            text[4], text[20] = rng.choice(["grobian", "lummox", "flegel"], 2)
        rows.append((i, " ".join(text) + ".", int(i % 5 == 0)))
    marks = toxicity.learn_insults(spark.createDataFrame(rows[:600], "doc_id long, text string, toxic int"))
    assert sorted(marks) == ["flegel$", "grobian$", "lummox$"]
    score = toxicity.toxicity_column(marks)
    held = spark.createDataFrame(rows[600:] + [(-1, None, 0), (-2, "", 0)], "doc_id long, text string, toxic int")
    assert held.where((score("text") >= 0.3).cast("int") != held.toxic).isEmpty()


def test_clauses_weigh_their_context():
    insult = re.compile(r"lummox\b")
    weigh = lambda text: toxicity.clause_weight(text.split(), insult)
    assert weigh("you lummox") > weigh("a lummox") > weigh("not lummox") > 0
    assert weigh("he said a lummox") < weigh("he a lummox")
    assert weigh("kill you") > 0 == weigh("kill time")


def test_pairs_of_compressed_texts_link_from_three_quarters_on():
    text = lambda low, high: " ".join(f"w{i}" for i in range(low, high))
    # 5-word shingles: 7 on each side of which 6 are shared is 6 of 8; 6 of which 5 are shared is 5 of 7.
    pairs = [(1, 2, text(0, 11), text(1, 12)), (1, 3, text(0, 10), text(1, 11)), (4, 5, "É \U0001f600", "É  \U0001f600"), (4, 6, "a b", "a c")]
    batch = pd.DataFrame(pairs * 40, columns=["a", "b", "first", "packed"])
    for column in ("first", "packed"):
        batch[column] = [zlib.compress(t.encode()) for t in batch[column]]
    (found,) = set_join._linked(iter([batch]))
    assert found.to_numpy().tolist() == [[1, 2], [4, 5]] * 40
    (none,) = set_join._linked(iter([batch[:0]]))
    assert none.empty


def test_pieces_equal_the_reference_encoder_and_decode(texts):
    import sentencepiece

    model = pieces.Pieces.load(MODEL)
    names = model.decoder()
    plain = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    varied = 0
    for _, text, *_ in texts:
        if text is None:
            continue
        for dropout in (0.0, 0.3):
            assert pieces.decode(model.encode(text, dropout, 5), names) == text
        if text and "▁" not in text and "<s>" not in text:
            assert model.encode(text).tolist() == plain.encode(text)
            varied += model.encode(text, 0.3, 5).tolist() != plain.encode(text)
    assert varied > 50


def test_dropout_varies_within_a_text_and_between_texts():
    model = pieces.Pieces.load(MODEL)
    names = model.decoder()

    def splits(text):
        """The pieces of each occurrence of a word that fills ``text``."""
        found = " ".join(names[i].decode().replace(" ", "_") for i in model.encode(text, 0.3, 5).tolist())
        return [word.split() for word in found.split("_") if word.strip()]

    one = splits(" ".join(["international"] * 400))
    assert len({tuple(s) for s in one}) > 20
    assert len({tuple(splits(f"international {i}")[0]) for i in range(400)}) > 20
    assert one == splits(" ".join(["international"] * 400))
    share = len(pieces.skipped_candidates(7, 1_000_001, 0.3)) / 1_000_001
    assert abs(share - 0.3) < 0.005


def test_trie_counts_equal_separate_scoring():
    ranks = {p: r for r, p in enumerate(["a", "b", "ab", "abc", "c", "bc", "cab"])}
    trie = token_counts.CountingTrie(ranks)
    for word in ["abc", "abcab", "ab", "abcabx", "é", "cabcab"]:
        assert trie.count(word) == token_counts.CountingTrie(ranks).count(word)
    assert trie.count("abc") == 1 and trie.count("é") == 2


def test_permutation_and_shards(spark):
    for n in (1, 2, 3, 1000, 4097):
        assert sorted(training_order.permute(np.arange(n), n, 9)) == list(range(n))
    rows = [(i, 0, i.to_bytes(4, "little")) for i in range(1000)]
    shards = training_order.training_shards(spark.createDataFrame(rows, "doc_id long, part int, tokens binary").repartition(7), 3, 64).orderBy("shard").collect()
    assert [s.first_slot for s in shards] == list(range(0, 1000, 64))
    order = np.frombuffer(b"".join(s.payload for s in shards), "<u4").tolist()
    assert sorted(order) == list(range(1000)) and order != sorted(order)
    assert order == [i for s in shards for i in s.doc_ids]


def test_sequences_hold_the_tokens_of_the_reference_encoder(spark, texts):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR", "")
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    rows = training_order.token_sequences(spark.createDataFrame(texts, DOCS), os.path.join(folder, "byte_bpe_50k.tiktoken"), 64).orderBy("doc_id", "part").collect()
    found: dict[int, list[int]] = {}
    for r in rows:
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u2").tolist())
    assert found.keys() == {i for i, t, *_ in texts if t}
    for i, text, *_ in texts:
        if text:
            ids = plain.encode(text, add_special_tokens=False).ids
            assert found[i][: len(ids) + 1] == [*ids, 50256] and set(found[i][len(ids) :]) == {50256} and len(found[i]) % 64 == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert set_join.near_duplicates(none).isEmpty()
    assert quality.quality_verdicts(none).isEmpty()
    assert decontamination.contamination(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert toxicity.learn_insults(spark.createDataFrame([], "doc_id long, text string, toxic int")) == []
    assert language.fit_languages(none).predict("text")[0] == "und"


def test_held_out_part(spark):
    rows = spark.range(50).select("id", (jobs._part("id", 5) == 0).alias("h")).collect()
    assert [r.h for r in rows] == [zlib.crc32(str(r.id).encode()) % 5 == 0 for r in rows]
