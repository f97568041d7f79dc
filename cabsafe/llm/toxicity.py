"""Toxicity scores from a weighted finite-state grammar over the clauses of a text."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the lexicon of insults is learned from, chosen by a hash of doc_id.
SAMPLE_TEXTS = 20_000
CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+")
# Closed word classes in English, German, French and Spanish.
TARGET = {"you", "your", "he", "she", "they", "him", "her", "them", "du", "dich", "ihr", "euch", "tu", "toi", "vous", "usted", "tú", "ellos"}
NEGATION = {"not", "never", "no", "nicht", "kein", "nie", "pas", "jamais", "nunca"}
REPORT = {"said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}
THREAT = {"kill", "hurt", "destroy", "töten", "umbringen", "tuer", "frapper", "matar", "golpear"}
CLASSES = ("insult", "threat", "target", "negation", "report", "other")
# Each transducer: (state, class read) -> (next state, factor on what the class weighs).
# Pairs that are not listed lead to state 0 with factor 1.
INSULT = {(0, "insult"): (0, 1.0)}
TARGETED = {(0, "target"): (1, 1.0), (1, "target"): (1, 1.0), (1, "insult"): (1, 1.5), (1, "other"): (1, 1.0), (1, "negation"): (1, 1.0), (1, "report"): (1, 1.0)}
THREATENING = {(0, "threat"): (1, 1.0), (1, "threat"): (1, 1.0), (1, "target"): (0, 1.0)}
NEGATED = {(0, "negation"): (1, 1.0), (1, "negation"): (1, 1.0), (1, "insult"): (0, 0.5), (1, "threat"): (0, 0.5)}
REPORTED = {(0, "report"): (1, 1.0), **{(1, c): (1, 0.6 if c in ("insult", "target") else 1.0) for c in CLASSES}}


def compose(*parts: dict) -> dict:
    """One transducer that runs ``parts`` side by side and multiplies their factors."""
    table = {}
    for states in product((0, 1), repeat=len(parts)):
        for c in CLASSES:
            steps = [part.get((state, c), (0, 1.0)) for part, state in zip(parts, states, strict=True)]
            table[states, c] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
    return table


GRAMMAR = compose(INSULT, TARGETED, THREATENING, NEGATED, REPORTED)


def clause_weight(words: list[str], insult: re.Pattern) -> float:
    """Weight of the insults, and of the threats that a target follows, in one clause."""
    states, total = (0,) * 5, 0.0
    for word in words:
        kind = ("insult" if insult.match(word) else "threat" if word in THREAT else "target" if word in TARGET
                else "negation" if word in NEGATION else "report" if word in REPORT else "other")
        before, (states, factor) = states, GRAMMAR[states, kind]
        if kind == "insult" or kind == "target" and before[2]:
            total += factor
    return total


def learn_insults(labelled: DataFrame) -> list[str]:
    """Words (ending in ``$``) and word stems that mark toxic texts among rows (doc_id, text, toxic).

    Candidates occur in at least five different toxic texts, and 20 times as often there as in others.
    Taken are those that explain toxic texts which no stronger one explains, and those as frequent.
    """
    known = labelled.where("text is not null and toxic in (0, 1)")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    sample = known.join(chosen, "doc_id", "left_semi")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(F.filter(words, lambda w: F.length(w) >= 4), lambda w: F.array(
        F.concat(w, F.lit("$")), *(F.substring(w, 1, n) for n in (4, 5, 6)))))
    marks = sample.dropDuplicates(["text"]).select("doc_id", "toxic", F.explode(F.array_distinct(stems)).alias("mark"))
    marks = marks.checkpoint()
    toxic = F.sum("toxic")
    strong = marks.groupBy("mark").agg(toxic.alias("n"), F.count("*").alias("all")).where("n >= 5 and (all - n) * 20 <= n").select("mark")
    texts: dict[int, set[str]] = {}
    for doc_id, mark in marks.where("toxic = 1").join(strong, "mark").select("doc_id", "mark").toLocalIterator():
        texts.setdefault(doc_id, set()).add(mark)
    support = Counter(m for found in texts.values() for m in found)
    related = lambda a, b: a.rstrip("$").startswith(b.rstrip("$")) or b.rstrip("$").startswith(a.rstrip("$"))
    taken: list[str] = []
    left, least = dict(texts), max(3, len(texts) // 200)
    while left:
        counts = Counter(m for found in left.values() for m in found)
        best = max(counts, key=lambda m: (counts[m], len(m), m))
        if counts[best] < least:
            break
        taken.append(best)
        left = {d: found for d, found in left.items() if best not in found}
    if taken:
        usual = sorted(support[m] for m in taken)[len(taken) // 2] / 2
        for mark in sorted((m for m in support if support[m] >= usual), key=lambda m: (-support[m], -len(m), m)):
            if not any(related(mark, t) for t in taken):
                taken.append(mark)
    return taken


def toxicity_column(insults: list[str]):
    """A column function that scores a text from 0 to 1; NULL and empty texts score 0."""
    stems = "|".join(re.escape(m[:-1]) + r"\b" if m.endswith("$") else re.escape(m) for m in insults) or r"(?!)"

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        insult = re.compile(stems)
        anywhere = re.compile(rf"\b(?:{stems}|(?:{'|'.join(sorted(THREAT))})\b)")
        for texts in batches:
            scores = []
            for text in texts:
                low, total, at = (text or "").lower(), 0.0, 0
                while found := anywhere.search(low, at):
                    start = max(low.rfind(c, at, found.start()) for c in ".!?;:\n") + 1 or at
                    clause = CLAUSE.match(low, start)
                    total += clause_weight(WORD.findall(clause.group()), insult)
                    at = clause.end()
                scores.append(1 - math.exp(-total))
            yield pd.Series(scores, dtype="float64")

    return F.pandas_udf(score, "double")
