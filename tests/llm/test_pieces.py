"""Piece encoding on Spark: lossless for odd texts, and equal to merging each segment without anything kept."""

from __future__ import annotations

import os

import numpy as np

from cabsafe.llm import pieces
from tests.llm.odd import ODD_SCHEMA, odd_documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def plain_ids(model: pieces.Pieces, segment: str, skips: set[int]) -> list[int]:
    """Look for the best merge among all neighbours again and again; a skipped one is not proposed again."""
    parts, met, passed = [(i, i + 1) for i in range(len(segment))], 0, set()
    while True:
        pairs = [(model.ranks[segment[a:d]], a, k) for k, ((a, _), (_, d)) in enumerate(zip(parts, parts[1:])) if segment[a:d] in model.ranks and (a, d) not in passed]
        if not pairs:
            break
        _, _, k = min(pairs)
        a, d = parts[k][0], parts[k + 1][1]
        if met in skips:
            passed.add((a, d))
        else:
            parts[k : k + 2] = [(a, d)]
        met += 1
    found = []
    for a, b in parts:
        part = segment[a:b]
        found += [model.ids[part]] if part in model.ids else [model.bytes_at[x] for x in part.encode()]
    return found


def test_merges_equal_a_plain_search(data_dir):
    import pyarrow.parquet as pq

    model = pieces.Pieces.load(MODEL)
    texts = pq.read_table(f"{data_dir}/sf0.001/documents.parquet")["text"].to_pylist()[:40]
    for seed, segment in enumerate({s for t in texts if t for s in pieces.SEGMENT.findall(" " + t[:2000])} | {" ß\U0001f600é", "    "}):
        skips = pieces.skipped_candidates(seed, 3 * len(segment), 0.3).tolist()
        for _ in range(4):  # rare at first, then kept
            assert np.frombuffer(model._segment(segment, skips), np.int32).tolist() == plain_ids(model, segment, set(skips))


def test_texts_merged_together_equal_a_plain_search():
    model = pieces.Pieces.load(MODEL)
    # Made-up texts: runs of spaces, characters without a piece, and segments of every length up to over 64.
    texts = ["", "   ", "a  bc   ", " ß\U0001f600é 日本語", "international " * 9, " " * 40 + "x"]
    texts += [("interoperability" * 5)[:n] + " the end" for n in range(1, 71, 3)]
    for dropout in (0.0, 0.1, 0.4):
        for text, ids in zip(texts, model.encode_together(texts, dropout, 5), strict=True):
            skipped = pieces.skipped_candidates(pieces.text_key(text, 5), 3 * len(text) + 3, dropout)
            want, at = [], 0
            for segment in pieces.SEGMENT.findall(" " + text):
                want += plain_ids(model, segment, set((skipped - at).tolist()))
                at += 3 * len(segment)
            assert ids.tolist() == want


def test_column_is_lossless(spark):
    documents = spark.createDataFrame(odd_documents(), ODD_SCHEMA)
    coded = documents.select("text", pieces.encode_column(spark, MODEL, 0.2, 3)("text").alias("e")).select("text", "e.*")
    rows = coded.select("*", pieces.decode_column(spark, MODEL)("ids").alias("decoded")).collect()
    assert len(rows) == len(odd_documents())
    assert all(r.lossless and r.decoded == r.text and r.n_tokens == len(r.ids) for r in rows)
