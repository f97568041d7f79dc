"""Word encoding against the tokenizers library, on real texts and on rows made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cabsafe.llm import word_pieces
from tests.llm.odd import ODD_SCHEMA, odd_documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_ids_and_decoded_texts_equal_the_library(spark, data_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(MODEL)
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").union(
        spark.createDataFrame(odd_documents(), ODD_SCHEMA).select("text")
    )
    encode = word_pieces.encode_column(spark, MODEL)
    rows = word_pieces.decode(documents.select("text", encode("text").alias("ids")), MODEL).collect()
    assert len(rows) > 200
    for row in rows:
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_every_byte_has_its_own_character():
    characters = word_pieces.byte_characters()
    assert len(set(characters)) == 256 and characters[ord("a")] == "a" and not any(c.isspace() for c in characters)


def test_empty_table_and_missing_ids(spark):
    encode = word_pieces.encode_column(spark, MODEL)
    assert spark.createDataFrame([], "text string").select(encode("text")).isEmpty()
    assert word_pieces.decode(spark.range(1).select(F.lit(None).cast("array<int>").alias("ids")), MODEL).first().decoded == ""
