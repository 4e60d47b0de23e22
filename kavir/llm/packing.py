"""Packing documents into training sequences by harmonic classes.

Class ``k`` holds pieces of length ``capacity / k``, and each of its sequences is filled
with exactly ``k`` pieces, so workers pack independently and share nothing. Documents are
cut into full sequences and then into falling powers of two: every piece has exactly the
length of its class, and a full sequence has no padding. Where a task ends, the pieces left
in unfilled classes are laid out longest first and cut into sequences whose lengths are
powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.encoders import word_encoder
from kavir.llm.staging import read_corpus

CAPACITY = 2048
#: The id that ends every document.
END = (1).to_bytes(4, "little")

_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
#: A piece and its place: doc_id, start, length, ids, doc_tokens.
Piece = tuple


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full sequences, then falling powers of two."""
    start = 0
    while start < n_tokens:
        length = min(capacity, 1 << ((n_tokens - start).bit_length() - 1))
        yield start, length
        start += length


class Bins:
    """Open sequences of one task, one for each class; fewer than ``2 * capacity`` pieces wait."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[Piece]] = {}

    def _close(self, pieces: list[Piece]) -> Iterator[Piece]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: Piece) -> Iterator[Piece]:
        held = self.open.setdefault(piece[2], [])
        held.append(piece)
        if len(held) * piece[2] == self.capacity:
            yield from self._close(self.open.pop(piece[2]))

    def finish(self) -> Iterator[Piece]:
        rest = [p for length in sorted(self.open, reverse=True) for p in self.open[length]]
        left = sum(p[2] for p in rest)
        while rest:
            room, taken = min(self.capacity, 1 << (left.bit_length() - 1)), 0
            left -= room
            while room:
                room -= rest[taken][2]
                taken += 1
            yield from self._close(rest[:taken])
            rest = rest[taken:]


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's JSON; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document, ids (little-endian unsigned 32-bit) and place.

    Null text counts as empty; such a document is the end id alone. Each row of ``docs`` is
    packed, repeated rows too. ``capacity`` must be a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def rows(pieces: list[Piece]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
         ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        bins = Bins(capacity, TaskContext.get().partitionId() << 40)
        for b in batches:
            out: list[Piece] = []
            for doc_id, ids in zip(b.column(0).to_pylist(), encoder.encode([t or "" for t in b.column(1).to_pylist()])):
                ids += END
                n = len(ids) // 4
                for start, length in cut(n, capacity):
                    out += bins.add((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
            if out:
                yield rows(out)
        if out := [*bins.finish()]:
            yield rows(out)

    placed = docs.select(F.col("doc_id").cast("long"), "text")
    return placed.mapInArrow(
        place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their ids."""
    return pieces.select(*(F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in _NAMES))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of at most 2,048 tokens."""
    return with_checksums(pack(read_corpus(spark, base, "documents"), read_tokenizer()))
