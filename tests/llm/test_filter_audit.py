"""Filter orders against applying the filters one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from cabsafe.llm import filter_audit
from tests.llm.odd import ODD_SCHEMA, odd_documents


def plain_failures(rows):
    """Letters of the failed filters of each row."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any(doc_id is not None and i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), smaller]
        found.append({letter for letter, failed in zip("ABCDE", tests, strict=True) if failed})
    return found


def test_equals_applying_each_order(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    documents = documents.unionByName(spark.createDataFrame(odd_documents(), ODD_SCHEMA), allowMissingColumns=True)
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").select("doc_id", "quality", "toxic")
    labels = labels.union(spark.createDataFrame([(101, 1, None), (101, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int"))
    rows = [(r.doc_id, r.text, r.lang) for r in documents.collect()]
    good, toxic = ({r.doc_id for r in labels.where(f"{c} = 1").collect()} - {None} for c in ("quality", "toxic"))
    failures = plain_failures(rows)

    expected, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        members = [(i, f) for (i, _, lang), f in zip(rows, failures, strict=True) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                before, left = left, [(i, f) for i, f in left if letter not in f]
                failing = sum(letter in f for _, f in members)
                shapley[part, letter] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(f == {letter} for _, f in members),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
                assert len(before) == len(left) + len(gone)
    found = filter_audit.filter_orders(filter_audit.failed_filters(documents), labels).collect()
    assert len(found) == len(expected)
    for r in found:
        assert expected[r.part, r.filter_order, r.step] == (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_other_filters_and_many_parts(spark):
    failed = spark.range(5000).selectExpr("id AS doc_id", "cast(id AS string) AS part", "cast(id % 8 AS int) AS failed")
    orders = filter_audit.filter_orders(failed, spark.createDataFrame([], "doc_id long, quality int, toxic int"), "XYZ")
    assert orders.count() == 5000 * 6 * 3
    row = orders.where("part = '3' AND filter_order = 'XZY' AND step = 3").first()
    assert (row.kept, row.removed, row.redundant, row.shapley) == (0, 0, 1, 3)


def test_no_documents(spark):
    none = filter_audit.failed_filters(spark.createDataFrame([], ODD_SCHEMA))
    assert filter_audit.filter_orders(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
