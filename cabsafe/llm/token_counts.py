"""Token counts under a unigram model, with forward scores shared by words of one prefix."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F

from cabsafe.llm.pieces import Pieces

PRE_TOKEN = re.compile(r"\s?[^\s]+|\s")
MAX_NODES = 1_000_000


class CountingTrie:
    """A trie of pre-tokens; each node has the best score of its prefix and that path's token count.

    A piece of rank r costs log(r + 2); a character outside the pieces costs its bytes at the last rank.
    """

    def __init__(self, ranks: dict[str, int]):
        self.costs = {p: math.log(r + 2) for p, r in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.byte_cost = math.log(len(ranks) + 2) + 1
        self._clear()

    def _clear(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        self.terminal: dict[str, int] = {}

    def count(self, word: str) -> int:
        found = self.terminal.get(word)
        if found is not None:
            return found
        if len(self.best) > MAX_NODES:
            self._clear()
        path = [0]
        for end, char in enumerate(word, 1):
            node = self.next.get((path[-1], char))
            if node is None:
                size = len(char.encode("utf-8", "surrogatepass"))
                score, tokens = self.best[path[-1]]
                best = (score + size * self.byte_cost, tokens + size)
                for start in range(max(0, end - self.longest), end):
                    cost = self.costs.get(word[start:end])
                    if cost is not None:
                        score, tokens = self.best[path[start]]
                        best = min(best, (score + cost, tokens + 1))
                node = self.next[path[-1], char] = len(self.best)
                self.best.append(best)
            path.append(node)
        self.terminal[word] = self.best[path[-1]][1]
        return self.terminal[word]


def token_count_column(spark, path: str):
    """A column function that counts the tokens of a text; NULL and empty texts have none."""
    ranks = {p: r for r, p in enumerate(Pieces.load(path).ids)}
    shared = spark.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = CountingTrie(shared.value)
        for texts in batches:
            yield pd.Series([sum(map(trie.count, PRE_TOKEN.findall(t or ""))) for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")
