"""Runnable jobs over a folder of raw tables: documents, benchmark, labels and pages."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsafe.llm import (
    decontamination,
    filter_audit,
    language,
    phrases,
    pieces,
    quality,
    set_join,
    token_counts,
    toxicity,
    training_order,
    url_filter,
    warc,
    word_pieces,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(doc_id: str, parts: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def training_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token sequences of all documents as fixed-stride shards in training order."""
    return training_order.training_shards(training_order.token_sequences(_table(spark, source_dir, "documents"), _tokenizer(BYTE_TOKENIZER)))


def token_counts_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    count = token_counts.token_count_column(spark, _tokenizer(PIECE_MODEL))
    return _table(spark, source_dir, "documents").select("doc_id", count("text").alias("n_tokens"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")).drop("spans")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of each document under merge-dropout."""
    encode = pieces.encode_column(spark, _tokenizer(PIECE_MODEL))
    return _table(spark, source_dir, "documents").select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.quality_verdicts(_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/warc-{uuid.uuid4()}"
    opening = warc.write_archives(warc.mark_revisits(_table(spark, source_dir, "pages")), folder)
    return warc.payload_digests(warc.read_chunks(spark, folder, opening))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates of each document."""
    return set_join.near_duplicates(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is held out from training."""
    documents = _table(spark, source_dir, "documents")
    held_out = _part("doc_id", 5) == 0
    predict = language.language_column(spark, language.fit_languages(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the URL rules on each page."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), spark.createDataFrame(url_filter.RULES, "key string, verdict string"))


def toxic_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out quarter."""
    known = labels.select("doc_id", "toxic").where("toxic is not null").where(_part("doc_id", 4) != 2)
    return documents.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the labels is held out from training."""
    documents = _table(spark, source_dir, "documents")
    score = toxicity.toxicity_column(toxicity.learn_insults(toxic_labels(documents, _table(spark, source_dir, "labels"))))
    scored = documents.select("doc_id", (_part("doc_id", 4) == 2).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def word_piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text they decode to."""
    path = _tokenizer(WORD_TOKENIZER)
    encode = word_pieces.encode_column(spark, path)
    coded = _table(spark, source_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return word_pieces.decode(coded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of two to five words of each language."""
    return phrases.collocations(_table(spark, source_dir, "documents"))


def filter_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five text filters removes in each order of the filters, by language."""
    failed = filter_audit.failed_filters(_table(spark, source_dir, "documents"))
    return filter_audit.filter_orders(failed, _table(spark, source_dir, "labels"))
