"""Lay out token sequences in a keyed random training order, in shards of fixed-length records."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 1024
ROUNDS = 6
#: How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed permutation of ``0 .. count-1`` puts each index.

    A Feistel network permutes the next even power of two; results beyond ``count`` go through it
    again until they fall inside.
    """
    half = max(1, ((max(count, 2) - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for i in range(ROUNDS):
            h = right + np.uint64((key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % 2**64)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
            left, right = right, left ^ ((h ^ (h >> np.uint64(31))) & mask)
        return left << np.uint64(half) | right

    out = network(np.asarray(index, np.uint64))
    while (outside := out >= np.uint64(count)).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def token_sequences(documents: DataFrame, ranks_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows of doc_id, part and ``length`` token ids as little-endian 16-bit numbers.

    ``ranks_path`` lists the vocabulary, each token in Base64 with its rank; the end mark is the next number.
    Each text ends with the end mark, and its last sequence is filled up with it. NULL and empty
    texts give no sequence.
    """
    with open(ranks_path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    shared = documents.sparkSession.sparkContext.broadcast({base64.b64decode(token): int(rank) for token, rank in pairs})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        tokenizer = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        end = len(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc_id, text in zip(batch.doc_id[at : at + 256], batch.text[at : at + 256], strict=True):
                    ids = np.array([*tokenizer.encode_ordinary(text), end], "<u2")
                    ids = np.pad(ids, (0, -len(ids) % length), constant_values=end)
                    rows += [(doc_id, part, ids[i : i + length].tobytes()) for part, i in enumerate(range(0, len(ids), length))]
                yield pd.DataFrame(rows, columns=["doc_id", "part", "tokens"])

    return documents.where("text != ''").select("doc_id", "text").mapInPandas(cut, "doc_id long, part int, tokens binary")


def training_shards(sequences: DataFrame, key: int = 1, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Shards of ``per_shard`` sequences (the last may hold fewer) in the order of their slots.

    A reader resumes at slot s in shard ``s // per_shard``, at byte ``s % per_shard * stride``.
    """
    numbered = sequences.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of that number are the partition, the lower 33 count its rows.
    part = F.shiftright("place", 33)
    sizes = numbered.groupBy(part.alias("at")).agg(F.count("*").alias("n"))
    offsets = sizes.select("at", (F.sum("n").over(Window.orderBy("at")) - F.col("n")).alias("offset"))
    count = numbered.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), count, key))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("slot")
        return pd.DataFrame([{
            "shard": rows.slot.iloc[0] // per_shard, "first_slot": rows.slot.iloc[0], "n_sequences": len(rows),
            "stride": len(rows.tokens.iloc[0]), "doc_ids": rows.doc_id.to_numpy(), "payload": b"".join(rows.tokens)}])

    placed = numbered.withColumn("at", part).join(F.broadcast(offsets), "at").withColumn(
        "slot", slot(F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1)))
    return placed.select("doc_id", "tokens", "slot", F.floor(F.col("slot") / per_shard).alias("shard")).groupBy("shard").applyInPandas(
        write, "shard long, first_slot long, n_sequences long, stride int, doc_ids array<long>, payload binary")
