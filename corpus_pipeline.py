"""Prepare a corpus for training: drop toxic and foreign texts, duplicates and benchmark passages, then encode.

Each stage takes the session, the documents its predecessor kept and the folder of raw tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsafe.llm import decontamination, jobs, language, pieces, set_join, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = toxicity.toxicity_column(toxicity.learn_insults(jobs.toxic_labels(docs, labels)))
    return docs.where(score("text") < jobs.TOXIC_SCORE)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the learned languages; NULL and letterless texts go."""
    predict = language.language_column(spark, language.fit_languages(docs))
    return docs.where(~predict("text")["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    first = set_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontamination.passage_matcher(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(found("text")["n_hit"] == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' columns with their token ids."""
    coded = pieces.encode_column(spark, jobs._tokenizer(jobs.PIECE_MODEL))
    return docs.select("doc_id", "lang", "source", coded("text").alias("e")).select("doc_id", "lang", "source", "e.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder and read again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
