"""Byte-pair merges for many pieces of text at once, in padded numpy matrices.

Pieces are bucketed by length and laid out as rows of token ids. In each round every row
merges its leftmost pair of lowest rank and closes the gap, so all rows of a bucket shrink
together. Ranks come from an open-addressing hash table over pairs of ids.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterable

import numpy as np

NO_RANK = np.int32(2**31 - 1)
#: Longer pieces are merged one by one from a heap, whose cost is not quadratic in length.
LONGEST_ROW = 256
#: Cells of one matrix, which bounds its memory.
MOST_CELLS = 1 << 19


class MergeTable:
    """Ranks and results of merges: ``left, right, merged`` ids in rank order or with ``ranks``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, ranks: np.ndarray):
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        self.mask = (1 << int(4 * max(len(keys), 1) - 1).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks = np.full(self.mask + 1, NO_RANK, np.int32)
        self.merged = np.zeros(self.mask + 1, np.int32)
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            at = slots[todo]
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[todo[free]]  # of several pairs for one slot, the last one gets it
            done = self.keys[at] == keys[todo]
            placed = todo[done]
            self.ranks[slots[placed]], self.merged[slots[placed]] = ranks[placed], merged[placed]
            todo = todo[~done]
            slots[todo] = (slots[todo] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) & np.uint64(self.mask)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The slot of each pair, or that of a free place (rank ``NO_RANK``) for unknown pairs."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        slots = self._slot(keys)
        held = self.keys[slots]
        todo = np.flatnonzero((held != keys) & (held != -1))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self.mask
            held = self.keys[slots[todo]]
            todo = todo[(held != keys[todo]) & (held != -1)]
        return slots.reshape(left.shape)

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids after all merges, and how many each piece has.

        Both in and out, the ids of all pieces lie one after the other.
        """
        starts, out, left = np.cumsum(sizes) - sizes, ids.astype(np.int32), sizes.copy()
        for i in np.flatnonzero(sizes > LONGEST_ROW):
            row = self._merge_long(out[starts[i] : starts[i] + sizes[i]].tolist())
            out[starts[i] : starts[i] + len(row)], left[i] = row, len(row)
        short = np.flatnonzero((sizes > 1) & (sizes <= LONGEST_ROW))
        width = np.where(sizes <= 16, -(-sizes // 2) * 2, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        for w in np.unique(width[short]):
            bucket = short[width[short] == w]
            step = max(1, MOST_CELLS // int(w))
            for a in range(0, len(bucket), step):
                self._merge_rows(out, starts, left, bucket[a : a + step], int(w))
        return out[np.arange(len(out)) - np.repeat(starts, sizes) < np.repeat(left, sizes)], left

    def _merge_rows(self, out: np.ndarray, starts: np.ndarray, left: np.ndarray, rows: np.ndarray, width: int) -> None:
        """Merge pieces ``rows`` in place: their ids in ``out`` and their counts in ``left``."""
        own = left[rows]
        ids = np.full((len(rows), width), -1, np.int32)
        held = np.arange(width) < own[:, None]
        ids[held] = out[(starts[rows, None] + np.arange(width))[held]]
        slot = self.find(ids[:, :-1], ids[:, 1:])
        rank = self.ranks[slot]
        while len(rows):
            line = np.arange(len(rows))
            best = rank.argmin(1) if rank.shape[1] else np.zeros(len(rows), np.int64)
            more = rank[line, best] != NO_RANK if rank.shape[1] else np.zeros(len(rows), bool)
            if not more.all():
                done = rows[~more]
                held = np.arange(ids.shape[1]) < own[~more, None]
                out[(starts[done, None] + np.arange(ids.shape[1]))[held]] = ids[~more][held]
                left[done] = own[~more]
                rows, own, ids, slot, rank, best = rows[more], own[more], ids[more], slot[more], rank[more], best[more]
                line = np.arange(len(rows))
                if not len(rows):
                    break
            ids[line, best] = self.merged[slot[line, best]]
            keep = np.ones(ids.shape, bool)
            keep[line, best + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(slot.shape, bool)
            keep[line, best] = False
            slot, rank = slot[keep].reshape(len(rows), -1), rank[keep].reshape(len(rows), -1)
            own = own - 1
            for side in (best - 1, best):  # the pairs that hold the merged id
                ok = np.flatnonzero((side >= 0) & (side < slot.shape[1]))
                if len(ok):
                    at = side[ok]
                    slot[ok, at] = self.find(ids[ok, at], ids[ok, at + 1])
                    rank[ok, at] = self.ranks[slot[ok, at]]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """One long piece: its pairs wait in a heap by rank, then position."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        slots = self.find(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(self.ranks[slots].tolist()) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j >= n or ids[i] != a or ids[j] != b:
                continue
            ids[i] = int(self.merged[self.find(np.array([a]), np.array([b]))[0]])
            ids[j] = -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    rank = int(self.ranks[self.find(np.array([ids[left]]), np.array([ids[right]]))[0]])
                    if rank != NO_RANK:
                        heapq.heappush(heap, (rank, left, ids[left], ids[right]))
        return [x for x in ids if x >= 0]


def _table(merges: Iterable[tuple[int, int, int, int]]) -> MergeTable:
    left, right, merged, ranks = np.array(list(merges), np.int32).reshape(-1, 4).T
    return MergeTable(left, right, merged, ranks)


def load_ranks(lines: bytes) -> tuple[MergeTable, np.ndarray, list[bytes]]:
    """From a file of base64 tokens and ranks: merges, the id of each byte, the bytes of each id.

    A pair merges when its joined bytes are a token; the rank is that token's id.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    merges = (
        (ranks[token[:i]], ranks[token[i:]], rank, rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    )
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return _table(merges), np.array([ranks[bytes([b])] for b in range(256)], np.int32), tokens


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def load_word_merges(definition: str) -> tuple[MergeTable, np.ndarray, np.ndarray]:
    """From a tokenizer's JSON: merges, and the id of each byte inside and at the end of a word."""
    model = json.loads(definition)["model"]
    vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    table = _table((vocab[a], vocab[b], vocab[a + b], rank) for rank, (a, b) in enumerate(pairs))
    letters = byte_letters()
    return table, np.array([vocab[c] for c in letters], np.int32), np.array([vocab[c + end] for c in letters], np.int32)
