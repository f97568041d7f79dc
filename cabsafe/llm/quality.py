"""Document quality rules with verdicts by host."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
#: A host is rejected when its shrunken failure rate is above this.
MAX_HOST_RATE = 0.8
#: Copies of each host verdict, so that documents of one frequent host join in several tasks.
SALTS = 32


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated 5-word windows."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    grams = list(zip(words, words[1:], words[2:], words[3:], words[4:], strict=False))
    repeated = 0
    if len(set(grams)) < len(grams):
        counts, covered = Counter(grams), 0
        for i, gram in enumerate(grams):
            if counts[gram] > 1:
                repeated += i + 5 - max(covered, i)
                covered = i + 5
    return len(words), sum(map(len, words)), len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated


def text_measures():
    """A column function that gives the measures of a text as a struct."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return F.pandas_udf(lambda texts: pd.DataFrame([measures(t) for t in texts], columns=names), ", ".join(f"{n} long" for n in names))


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk towards a beta prior fitted to the hosts' own rates.

    The prior has the hosts' mean rate and, by the method of moments, their variance beyond what
    chance gives; with a single host or equal rates it weighs as a thousand documents.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    rate = F.col("k") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("m"), F.var_pop(rate).alias("v"), F.avg(1 / F.col("n")).alias("inv"))
    chance = F.col("m") * (1 - F.col("m"))
    extra = F.greatest(F.col("v") - chance * F.col("inv"), chance / 1001, F.lit(1e-9))
    weight = F.greatest(chance / extra - 1, F.lit(1.0))
    prior = prior.select(F.struct((F.col("m") * weight).alias("a"), weight.alias("w")).alias("p"))
    return hosts.withColumn("p", prior.scalar()).select(
        "host", ((F.col("k") + F.col("p.a")) / (F.col("n") + F.col("p.w"))).alias("host_rate"))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Measures, the base rules' outcome and the verdict for each document (doc_id, text, source).

    The source is the host. NULL sources form one host. A document is kept if it passes the base
    rules and its host's shrunken failure rate is at most ``MAX_HOST_RATE``.
    """
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), text_measures()("text").alias("m")).select("doc_id", "host", "m.*")
    judged = judged.withColumn("failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    judged = judged.checkpoint()
    hosts = host_rates(judged).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        judged.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        .join(hosts, ["host", "salt"], "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.col("failed").alias("base_failed"),
                (~F.col("failed") & (F.col("host_rate") <= MAX_HOST_RATE)).alias("kept"), "host_rate")
    )
