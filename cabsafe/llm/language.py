"""Language identification with interpolated Kneser-Ney character models in sorted hash arrays."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Further copies of texts are left out by a broadcast up to this number, else by a shuffled join.
BROADCAST_COPIES = 1_000_000
DISCOUNT = 0.75
#: Characters after which a text's mean cost is taken as settled; shorter texts may stray further.
SETTLED = 400
#: Shares of a language's own texts that its limit may reject, and of foreign texts that it may let through.
OWN_REJECTED, FOREIGN_KEPT = 0.005, 0.05
FLOOR = 1e-7
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _codes(text: str) -> np.ndarray:
    """Code points, 21 bits each, behind two marks for the start of the text.

    Each run of other characters than letters is one space, as they say nothing about the language.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    return np.concatenate([[1, 1], np.where(letter, codes, 32)[kept]]).astype(np.int64)


def _grams(c: np.ndarray) -> np.ndarray:
    """A 63-bit number for each character with the two before it, without collisions."""
    return c[:-2] << 42 | c[1:-1] << 21 | c[2:]


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (lang, half, gram, n) of whole texts, summed over about PIECE characters each."""
    for frame in batches:
        for (lang, half), texts in frame.groupby(["lang", "half"])["text"]:
            waiting, size = [], 0
            for at, text in enumerate(texts, 1):
                waiting.append(_grams(_codes(text)))
                size += len(waiting[-1])
                if size >= PIECE or at == len(texts):
                    grams, n = np.unique(np.concatenate(waiting), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "half": half, "gram": grams, "n": n})
                    waiting, size = [], 0


class LanguageModels:
    """Trigram, bigram and single-character costs of all languages, one column for each.

    A character that no language has seen in its context costs what it does in the shorter context, and
    the weight with which each language falls back from the longer one.
    """

    def __init__(self, langs: list[str], trigrams: dict[str, Counter]):
        self.langs = langs
        models = [_kneser_ney(trigrams.get(lang, Counter())) for lang in langs]
        self.tables = []
        for order in range(3):
            keys = np.array(sorted(set().union(*(m[order] for m in models))), np.int64)
            costs = np.array([[m[3](order, k) for m in models] for k in keys.tolist()], np.float64).reshape(len(keys), len(models))
            self.tables.append((keys, -np.log(costs)))
        self.weights = []
        for order in range(2):
            keys = np.array(sorted(set().union(*(m[4][order] for m in models))), np.int64)
            shares = np.array([[m[4][order].get(k, 1.0) for m in models] for k in keys.tolist()], np.float64).reshape(len(keys), len(models))
            self.weights.append((keys, -np.log(shares)))
        self.usual = np.zeros(len(langs))
        self.limits = np.full(len(langs), np.inf)

    def costs(self, text: str) -> tuple[np.ndarray, int]:
        """Mean cost of a character of ``text`` in each language, and the number of characters that count."""
        total, codes = np.zeros(len(self.langs)), _codes(text)
        for at in range(0, len(codes) - 2, PIECE):
            grams = _grams(codes[at : at + PIECE + 2])
            for order, bits in enumerate((63, 42, 21)):
                part = grams & ((1 << bits) - 1)
                cost, known = _looked_up(self.tables[order], part)
                total += cost
                grams = grams[~known]
                if order < 2 and len(grams):
                    total += _looked_up(self.weights[order], part[~known] >> 21)[0]
            total += len(grams) * -np.log(FLOOR)
        size = max(1, len(codes) - 2)
        return total / size, size

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of belief (0 to 1) and whether the text is unlike all languages."""
        if not text or not self.langs or not has_letter(text):
            return "und", 0.0, True
        costs, size = self.costs(text)
        best = int(np.argmin(costs))
        belief = np.exp(-(costs - costs[best]) * min(size, 50))
        return self.langs[best], float(1 / belief.sum()), bool((costs[best] - self.usual[best]) * min(size, SETTLED) ** 0.5 > self.limits[best])


def _looked_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed costs of the ``wanted`` keys that the table knows, and which these are."""
    keys, costs = table
    if not len(keys):
        return np.zeros(costs.shape[1]), np.zeros(len(wanted), bool)
    slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[slot] == wanted
    return np.bincount(slot[known], minlength=len(keys)) @ costs, known


def _kneser_ney(tri: Counter):
    """Keys seen in each order, the interpolated probability of any key of an order, and the back-off weights."""
    low42, low21 = (1 << 42) - 1, (1 << 21) - 1
    bi, uni = Counter(g & low42 for g in tri), Counter()
    uni.update(g & low21 for g in bi)
    tri_sum, tri_kinds, bi_sum, bi_kinds = Counter(), Counter(), Counter(), Counter()
    for g, n in tri.items():
        tri_sum[g >> 21] += n
        tri_kinds[g >> 21] += 1
    for g, n in bi.items():
        bi_sum[g >> 21] += n
        bi_kinds[g >> 21] += 1
    total = sum(uni.values())

    def p(order: int, g: int) -> float:
        one = (uni[g & low21] / total if total else 0.0) * (1 - FLOOR) + FLOOR
        if order == 2:
            return one
        h = g >> 21 & low21
        two = (max(bi[g & low42] - DISCOUNT, 0) + DISCOUNT * bi_kinds[h] * one) / bi_sum[h] if bi_sum[h] else one
        if order == 1:
            return two
        h = g >> 21
        return (max(tri[g] - DISCOUNT, 0) + DISCOUNT * tri_kinds[h] * two) / tri_sum[h] if tri_sum[h] else two

    weights = [{h: DISCOUNT * kinds[h] / sums[h] for h in sums} for sums, kinds in ((tri_sum, tri_kinds), (bi_sum, bi_kinds))]
    return tri, bi, uni, p, weights


def distinct_texts(labelled: DataFrame) -> DataFrame:
    """Rows (doc_id, lang, text) without NULLs, of equal texts in a language only the one with the smallest id."""
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    first = known.groupBy("lang", F.md5(F.col("text").cast("binary")).alias("digest")).agg(F.min("doc_id").alias("doc_id"))
    copies = known.select("doc_id").join(first.select("doc_id"), "doc_id", "left_anti").checkpoint()
    return known.join(F.broadcast(copies) if copies.count() <= BROADCAST_COPIES else copies, "doc_id", "left_anti")


def fit_languages(labelled: DataFrame) -> LanguageModels:
    """Models from all distinct texts of rows (doc_id, text, lang), with calibrated limits.

    For the limits each half of the texts is judged by models of the other half.
    """
    texts = distinct_texts(labelled).select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    counts = texts.mapInPandas(_count_trigrams, "lang string, half int, gram long, n long").groupBy("lang", "half", "gram").agg(F.sum("n").alias("n"))
    halves: list[dict[str, Counter]] = [{}, {}]
    for row in counts.toLocalIterator():
        halves[row.half].setdefault(row.lang, Counter())[row.gram] = row.n
    langs = sorted(halves[0].keys() | halves[1].keys())
    models = LanguageModels(langs, {lang: sum((h.get(lang, Counter()) for h in halves), Counter()) for lang in langs})
    if langs:
        _calibrate(models, texts, [LanguageModels(langs, half) for half in reversed(halves)])
    return models


def _calibrate(models: LanguageModels, texts: DataFrame, judges: list[LanguageModels]) -> None:
    """Set each language's usual cost, and a limit between its own texts and foreign ones.

    A text counts for the language that suits it best. It is then judged again as if that language had
    not been learned, as an example of a foreign text. Labels may be wrong, so they play no part here.
    A language that suits no text best takes the widest limits of the others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(judges)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for text, half in zip(frame["text"], frame["half"], strict=True):
                if has_letter(text):
                    costs, size = shared.value[half].costs(text)
                    for foreign in (False, True)[: len(costs)]:
                        best = int(costs.argmin())
                        rows.append((best, foreign, costs[best], size))
                        costs[best] = np.inf
            yield pd.DataFrame(rows, columns=["at", "foreign", "cost", "size"])

    judged = texts.select("text", "half").mapInPandas(judge, "at int, foreign boolean, cost double, size long").checkpoint()
    medians = dict(judged.where("not foreign").groupBy("at").agg(F.percentile_approx("cost", 0.5)).collect())
    if not medians:
        return
    models.usual = np.array([medians.get(at, max(medians.values())) for at in range(len(models.langs))])
    usual = F.element_at(F.array(*[F.lit(float(u)) for u in models.usual]), F.col("at") + 1)
    strange = (F.col("cost") - usual) * F.sqrt(F.least("size", F.lit(SETTLED)))
    found = judged.groupBy("at").agg(
        F.percentile_approx(F.when(~F.col("foreign"), strange), 1 - OWN_REJECTED, 10_000),
        F.percentile_approx(F.when(F.col("foreign"), strange), FOREIGN_KEPT, 10_000),
    )
    limits = {at: max(own, (own + foreign) / 2 if foreign is not None else 2 * own) for at, own, foreign in found.collect() if own is not None}
    models.limits = np.array([limits.get(at, max(limits.values())) for at in range(len(models.langs))])


def language_column(spark, models: LanguageModels):
    """A column function that gives lang_pred, score and rejected for a text.

    NULL texts and texts without letters are ``und`` with score 0, and rejected.
    """
    shared = spark.sparkContext.broadcast(models)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
