"""Byte-pair encoding of words with end marks, from a tokenizers JSON file, and its decoding."""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = regex.compile(r"\s+")
#: Encoded words, and runs of characters between blanks, that a worker keeps; the least recently used go first.
CACHED = 100_000
#: Longer ones are not kept.
CACHED_CHARS = 32
#: In place of a symbol that has been merged into the one before.
GONE = -1


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class WordPieces:
    """Merges of a vocabulary whose words end in a mark, read from the JSON text of its file.

    The file's normaliser must be NFC, blanks and lower case, and its splitter one pattern of words. Letters
    that Unicode has added in the last versions may be split otherwise than by the tokenizers library.
    """

    def __init__(self, description: str):
        file = json.loads(description)
        vocabulary, self.end = file["model"]["vocab"], file["model"]["end_of_word_suffix"] or ""
        self.names = {i: piece for piece, i in vocabulary.items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        characters = byte_characters()
        self.inner = [vocabulary[c] for c in characters]
        self.last = [vocabulary[c + self.end] for c in characters]
        merges = file["model"]["merges"]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.word = lru_cache(CACHED)(self.merge)
        self.run = lru_cache(CACHED)(self.split_and_merge)

    def merge(self, word: str) -> bytes:
        """Ids of a word, as 32-bit numbers: the neighbours of the lowest rank merge first, the leftmost of equals.

        Symbols form a list linked both ways. A queue entry whose symbols have changed since is stale and skipped.
        """
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        end, rank_of = len(symbols), self.ranks.get
        # A queue entry is the rank, then the place of its left symbol.
        queue = [rank * end + i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        if queue:
            heapq.heapify(queue)
            after, before = list(range(1, end + 1)), list(range(-1, end - 1))
            while queue:
                rank, left = divmod(heapq.heappop(queue), end)
                right = after[left]
                if right == end or rank_of((symbols[left], symbols[right])) != rank:
                    continue
                symbols[left] = merged = self.merged[rank]
                symbols[right] = GONE
                after[left] = right = after[right]
                if right != end:
                    before[right] = left
                    if (rank := rank_of((merged, symbols[right]))) is not None:
                        heapq.heappush(queue, rank * end + left)
                if (left := before[left]) >= 0 and (rank := rank_of((symbols[left], merged))) is not None:
                    heapq.heappush(queue, rank * end + left)
            symbols = [s for s in symbols if s != GONE]
        return array("i", symbols).tobytes()

    def split_and_merge(self, run: str) -> bytes:
        """Ids of characters without a blank: one word, or words and signs side by side."""
        return b"".join([self.word(w) if len(w) <= CACHED_CHARS else self.merge(w) for w in self.pattern.findall(run)])

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers, in normal form C and lower case; the string of a special token is that token."""
        found = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            if not part.isascii():
                # A sigma is lowered alike wherever it stands in a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # str.split takes these four for blanks, patterns don't.
            runs = BLANKS.split(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
            found += [self.run(r) if len(r) <= CACHED_CHARS else self.split_and_merge(r) for r in runs]
        return b"".join(found)


def _description(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(spark, path: str):
    """A column function: token ids of texts; a NULL or empty text has none.

    ``path`` is read on Spark's driver; its few megabytes go to every worker.
    """
    shared = spark.sparkContext.broadcast(_description(path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = WordPieces(shared.value)
        for texts in batches:
            ids = [pieces.encode(t.as_py() or "") for t in texts]
            starts = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return F.arrow_udf(encode, "array<int>")


def decode(coded: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the vocabulary strings of the token ids, one space between two; no ids give an empty text."""
    known = WordPieces(_description(path)).names
    names = coded.sparkSession.createDataFrame([([known.get(i, "") for i in range(max(known) + 1)],)], "names array<string>")
    joined = F.array_join(F.transform(ids, lambda i: F.get("_names", i)), " ")
    return coded.withColumn("_names", names.scalar()).withColumn(text, F.coalesce(joined, F.lit(""))).drop("_names")
