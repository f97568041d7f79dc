"""SentencePiece encoding with seeded merge-dropout, and its lossless decoding."""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

#: No piece has a space behind another character, so no merge crosses these segments.
SEGMENT = re.compile(r" *[^ ]+| +")
#: Longest segments of each group that is merged in step; longer ones are merged one by one.
WIDTHS = (4, 8, 12, 16, 24, 32, 64)
#: Characters after which the texts met so far are encoded together.
TOGETHER = 1 << 19
#: Candidates decided at once.
DECIDED = 1 << 18
#: Rank of a pair that makes no piece, and the first agenda entry behind all others.
NO_RANK = (1 << 25) - 1
DONE = NO_RANK << 6
#: Places in the table of pairs, as a power of two, for each pair in it; the factor spreads the pairs.
ROOM = 4
SPREAD = 0x9E3779B97F4A7C15


def text_key(text: str, seed: int) -> int:
    digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8, salt=seed.to_bytes(8, "little", signed=True))
    return int.from_bytes(digest.digest(), "little")


def skipped_candidates(key: int, n: int, dropout: float) -> np.ndarray:
    """Those of a text's candidates 0 to ``n`` - 1 that a hash under the text's key skips."""
    found = []
    for at in range(0, n, DECIDED):
        end = min(n, at + DECIDED)
        x = np.arange(at // 2, (end + 1) // 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        chance = (x ^ x >> np.uint64(31)).view(np.uint32)[: end - at]
        found.append(np.flatnonzero(chance < int(dropout * 2**32)) + at)
    return np.concatenate(found)


@dataclass
class Pieces:
    """The pieces of a merge-type model with byte fallback; spaces are written as spaces."""

    ids: dict[str, int]
    ranks: dict[str, int]
    bytes_at: list[int]

    def __post_init__(self) -> None:
        """Number the pieces and their characters as symbols, and list which pairs make a piece."""
        names = [*self.ranks, *sorted({c for p in self.ranks for c in p} - self.ranks.keys())]
        number = {p: i for i, p in enumerate(names)}
        # The last symbol stands for all other characters.
        self.symbol_ids = np.array([*(self.ids.get(p, -1) for p in names), -1], np.int32)
        self.symbol_ranks = np.array([*(self.ranks.get(p, NO_RANK) for p in names), NO_RANK], np.int32)
        self.symbol_of = np.full(0x110000, len(names), np.int32)
        for p, i in number.items():
            if len(p) == 1:
                self.symbol_of[ord(p)] = i
        made = {number[p[:i]] * len(self.symbol_ids) + number[p[i:]]: number[p] for p in self.ranks for i in range(1, len(p)) if p[:i] in number and p[i:] in number}
        bits = (ROOM * len(made) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.pairs, self.made = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int32)
        for pair, symbol in made.items():
            at = (pair * SPREAD & (1 << 64) - 1) >> 64 - bits
            while self.pairs[at] >= 0:
                at = (at + 1) % len(self.pairs)
            self.pairs[at], self.made[at] = pair, symbol

    @classmethod
    def load(cls, path: str) -> Pieces:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        names = {i: sp.id_to_piece(i).replace("▁", " ") for i in plain}
        order = {score: rank for rank, score in enumerate(sorted({sp.get_score(i) for i in plain}, reverse=True))}
        ranks = {p: order[sp.get_score(i)] for i, p in names.items()}
        return cls({p: i for i, p in names.items()}, ranks, [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def encode(self, text: str, dropout: float = 0.0, seed: int = 0) -> np.ndarray:
        """Token ids; each candidate merge is skipped by a hash of seed, text, segment and candidate."""
        return self.encode_together([text], dropout, seed)[0]

    def encode_together(self, texts: Sequence[str], dropout: float, seed: int) -> list[np.ndarray]:
        """Token ids of each text. Segments of similar length merge in step, one candidate of each at a time."""
        joined = " " + " ".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        # A segment meets fewer than three candidates for each of its characters.
        skipped = np.zeros(3 * len(codes) if dropout else 0, bool)
        for text, at in zip(texts, bounds.tolist()) if dropout else ():
            skipped[skipped_candidates(text_key(text, seed), 3 * len(text) + 3, dropout) + 3 * at] = True
        space = codes == 32
        begins = space & ~np.concatenate([[False], space[:-1]])
        begins[bounds[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))
        symbols = np.append(self.symbol_of[codes], np.int32(len(self.symbol_ids) - 1))
        made = self._made(symbols[:-1], symbols[1:])
        made[ends - 1] = -1
        after, before = np.arange(1, len(codes) + 1), np.arange(-1, len(codes))
        # Ids that each place gives: none if it was merged into another, several if it is written as bytes.
        counts = np.ones(len(codes), np.int64)
        sizes, low = ends - starts, 1
        for width in WIDTHS:
            chosen = (sizes > low) & (sizes <= width)
            self._merge_in_step(starts[chosen], ends[chosen], width, skipped, symbols, made, after, before, counts)
            low = width
        symbols = symbols[:-1]
        long = [(a, np.frombuffer(self._segment(joined[a:b], np.flatnonzero(skipped[3 * a : 3 * b]).tolist()), np.int32), b) for a, b in zip(starts[sizes > low].tolist(), ends[sizes > low].tolist())]
        for a, ids, b in long:
            symbols[a:b], counts[a:b] = 0, 0
            counts[a] = len(ids)
        ids = self.symbol_ids[symbols]
        unknown = (ids < 0) & (counts > 0)
        if unknown.any():
            rare = codes[unknown]
            counts[unknown] = 1 + (rare >= 0x80).astype(np.int64) + (rare >= 0x800) + (rare >= 0x10000)
        ids = np.repeat(ids, counts)
        if unknown.any():
            data = rare.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            ids[ids < 0] = np.array(self.bytes_at, np.int32)[np.frombuffer(data, np.uint8)]
        places = np.concatenate([[0], np.cumsum(counts)])
        for a, own, _ in long:
            ids[places[a] : places[a] + len(own)] = own
        return np.split(ids, places[bounds[1:-1]])

    def _made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair of symbols makes, or -1."""
        pair = left * np.int64(len(self.symbol_ids)) + right
        at = (pair.view(np.uint64) * np.uint64(SPREAD) >> self.shift).view(np.int64)
        found = self.pairs[at]
        other = np.flatnonzero((found != pair) & (found >= 0))
        while len(other):
            at[other] = moved = (at[other] + 1) % len(self.pairs)
            found = self.pairs[moved]
            other = other[(found != pair[other]) & (found >= 0)]
        return self.made[at]

    def _merge_in_step(
        self, starts: np.ndarray, ends: np.ndarray, width: int, skipped: np.ndarray, symbols: np.ndarray, made: np.ndarray, after: np.ndarray, before: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge these segments as ``_segment`` does, writing the results to the places of their characters.

        ``made`` is what each place and the next one make; ``after`` and ``before`` lead to a place's neighbours.
        An agenda entry is the pair's rank, then its place in the segment; each segment has a column.
        """
        lanes = np.arange(width)[:, None]
        at = np.minimum(starts + lanes, len(made) - 1)
        agenda = np.where(starts + lanes < ends, self.symbol_ranks[made[at]] << 6 | lanes, DONE).astype(np.int32)
        met = 0
        while len(starts):
            best = agenda.min(axis=0)
            at = np.flatnonzero(best < DONE)
            if 4 * len(at) < 3 * len(starts):
                agenda, starts, ends, best = agenda[:, at], starts[at], ends[at], best[at]
                at = np.arange(len(starts))
            lane = best[at] & 63
            agenda[lane, at] = DONE
            if len(skipped):
                kept = ~skipped[3 * starts[at] + met]
                at, lane = at[kept], lane[kept]
            met += 1
            start = starts[at]
            left = start + lane
            right = after[left]
            agenda[right - start, at] = DONE
            counts[right] = 0
            symbols[left] = merged = made[left]
            after[left] = right = after[right]
            before[right] = left
            made[left] = found = np.where(right < ends[at], self._made(merged, symbols[right]), -1)
            agenda[lane, at] = self.symbol_ranks[found] << 6 | lane
            inner = np.flatnonzero(lane)
            left = before[left[inner]]
            made[left] = found = self._made(symbols[left], merged[inner])
            lane = left - start[inner]
            agenda[lane, at[inner]] = self.symbol_ranks[found] << 6 | lane

    def _segment(self, segment: str, skips: Iterable[int]) -> bytes:
        """Ids of one segment, as 32-bit numbers.

        Neighbours merge from the best rank down, leftmost first, but for the candidates at ``skips``.
        """
        parts: list[str | None] = list(segment)
        end, rank_of, met, skips = len(parts), self.ranks.get, 0, set(skips)
        # An agenda entry is the rank, then the place of its left part; it is stale if these parts have changed.
        agenda = [rank * end + i for i, rank in enumerate(map(rank_of, map(add, parts, parts[1:]))) if rank is not None]
        if agenda:
            heapify(agenda)
            after, before = list(range(1, end + 1)), list(range(-1, end - 1))
            while agenda:
                rank, left = divmod(heappop(agenda), end)
                right = after[left]
                if parts[left] is None or right == end or rank_of(merged := parts[left] + parts[right]) != rank:
                    continue
                met += 1
                if met - 1 in skips:
                    continue
                parts[left], parts[right] = merged, None
                after[left] = right = after[right]
                if right != end:
                    before[right] = left
                    if (rank := rank_of(merged + parts[right])) is not None:
                        heappush(agenda, rank * end + left)
                if (left := before[left]) >= 0 and (rank := rank_of(parts[left] + merged)) is not None:
                    heappush(agenda, rank * end + left)
        ids = array("i")
        for part in parts:
            if part is not None:
                if (known := self.ids.get(part)) is not None:
                    ids.append(known)
                else:
                    ids.extend([self.bytes_at[b] for b in part.encode("utf-8", "surrogatepass")])
        return ids.tobytes()

    def decoder(self) -> dict[int, bytes]:
        return {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes_at)}


def decode(ids: np.ndarray, names: dict[int, bytes]) -> str:
    return b"".join(map(names.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def _parts(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """The texts in runs of ``TOGETHER`` characters or one text more."""
    first, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= TOGETHER or i == len(texts):
            yield texts[first:i]
            first, size = i, 0


def encode_column(spark, path: str, dropout: float = 0.1, seed: int = 1):
    """A column function: token ids, their number, and whether they decode to the text.

    NULL gives no ids; an empty text gives the single piece of its leading space.
    """
    shared = spark.sparkContext.broadcast(Pieces.load(path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, names = shared.value, shared.value.decoder()
        for batch in batches:
            texts = batch.to_pylist()
            known = [t for t in texts if t is not None]
            coded: list[np.ndarray] = []
            for part in _parts(known):
                coded += pieces.encode_together(part, dropout, seed)
            found = iter(coded)
            ids = [np.zeros(0, np.int32) if t is None else next(found) for t in texts]
            same = [t is None or decode(i, names) == t for t, i in zip(texts, ids)]
            counts = [len(i) for i in ids]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.StructArray.from_arrays([lists, pa.array(counts, pa.int64()), pa.array(same, pa.bool_())], ["ids", "n_tokens", "lossless"])

    return F.arrow_udf(encode, "ids array<int>, n_tokens long, lossless boolean")


def decode_column(spark, path: str):
    """A column function that turns token ids back into their text; NULL and no ids give NULL."""
    names = spark.sparkContext.broadcast(Pieces.load(path).decoder())
    return F.pandas_udf(lambda ids: ids.map(lambda i: None if i is None or not len(i) else decode(i, names.value)), "string")
