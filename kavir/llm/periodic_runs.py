"""Finds word sequences that repeat themselves within a document.

The search uses the dictionary of basic factors: for each power of two, stretches of that many
words are numbered so that equal stretches have equal numbers. Where a stretch occurs again
within twice its length, and again at the same distance, those places form an arithmetic
progression whose step is a period. Each progression is extended to the run it lies in; runs
found at several lengths count once.

A run is a stretch of consecutive words with smallest period q, at least ``max(6, 4 * q)``
words long, that can't be extended. The documents of an Arrow batch are numbered together, and
lengths end where no stretch occurs twice, so that clean texts cost a few sorts.

Words are split at ASCII white space. Null and empty texts have no words and no runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Characters of text whose words are numbered together; one document is never cut.
_BATCH = 4 << 20

REPORT = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string"
)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of ``keys`` in sorted order, ties by position, and where new keys begin there."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.concatenate(([True], ranked[1:] != ranked[:-1]))


def find_runs(names: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of each run of a number sequence, by start, then period."""
    n, size = len(names), 1
    found = [np.empty((0, 3), np.int64)]
    places = np.arange(n)  # starts of stretches that may occur again
    current = np.asarray(names, np.int64)
    while len(places):
        order, new = _numbered(current[places])
        number = np.cumsum(new) - 1
        sorted_places = places[order]
        step = np.zeros(n, np.int64)  # distance to the next equal stretch, 0 if too far
        ahead = np.diff(sorted_places)
        near = ~new[1:] & (ahead <= size)
        step[sorted_places[:-1][near]] = ahead[near]
        found.append(_extended(step, size))
        # Only stretches that occur twice can begin or end a longer one that does.
        again = np.bincount(number)[number] > 1
        current = np.full(n, -1, np.int64)
        current[sorted_places[again]] = number[again]
        places = np.flatnonzero(current[: max(n - size, 0)] >= 0)
        places = places[current[places + size] >= 0]
        joined = np.full(n, -1, np.int64)
        joined[places] = current[places] * n + current[places + size]
        current, size = joined, 2 * size
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _extended(step: np.ndarray, size: int) -> np.ndarray:
    """``(start, period, length)`` of the runs that hold progressions of stretches of ``size`` words.

    As long as consecutive stretches recur at one distance, the run goes on; it ends with the
    second occurrence of the last of them.
    """
    edges = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1]))) if len(step) else np.empty(0, np.int64)
    period = step[edges]
    length = np.diff(np.append(edges, len(step))) - 1 + period + size
    keep = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
    return np.column_stack((edges, period, length))[keep]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _surplus(n: int, runs: np.ndarray) -> np.ndarray:
    """Which words lie in a run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, and how many of them lie before each text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    tokens = lists.flatten()
    real = pc.not_equal(pc.binary_length(tokens), 0)
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    offsets = lists.offsets.to_numpy()
    return tokens.filter(real), before[offsets - offsets[0]]


def document_runs(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Words and runs of each text."""
    tokens, bounds = _split(texts)
    codes = tokens.dictionary_encode().indices.to_numpy().astype(np.int64)
    # A number of its own after each text keeps runs from crossing into the next one.
    index = np.arange(len(texts))
    flat = np.insert(codes, bounds[1:], len(codes) + index)
    runs = find_runs(flat)
    firsts = bounds[:-1] + index
    owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i in index:
        yield tokens.slice(bounds[i], bounds[i + 1] - bounds[i]), runs[cuts[i]: cuts[i + 1]] - [firsts[i], 0, 0]


def collapse(tokens: pa.Array, runs: np.ndarray) -> str:
    """The words joined by single spaces, each run reduced to its first period."""
    kept = tokens.filter(pa.array(~_surplus(len(tokens), runs))) if len(runs) else tokens
    return " ".join(kept.to_pylist())


def _report(tokens: pa.Array, runs: np.ndarray) -> tuple:
    listed = _sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs.tolist()))
    collapsed = _sha256(collapse(tokens, runs))
    if not len(runs):
        return 0, None, None, None, None, listed, collapsed
    start, length, period = runs[0].tolist()
    for s, n, q in runs[1:].tolist():
        if n * period > length * q:  # exact; on ties the earlier run stays
            start, length, period = s, n, q
    return len(runs), start, length, period, 1000 * length // period, listed, collapsed


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``_BATCH`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // _BATCH
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its most repetitive run, and digests of all runs and of the collapsed text.

    One row per input row with the columns of ``REPORT``. The most repetitive run has the
    greatest length by period, ties to the smallest start, then period.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_pieces(batches):
            columns = list(zip(*(_report(*found) for found in document_runs(batch.column("text")))))
            types = [pa.int64()] * 5 + [pa.string()] * 2
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=[c.split()[0] for c in REPORT.split(", ")])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(report, REPORT)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with runs reduced to their first period; texts without runs are unchanged."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_pieces(batches):
            old = batch.column("text")
            texts = [collapse(*found) if len(found[1]) else old[i].as_py() for i, found in enumerate(document_runs(old))]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, old.type))

    return docs.mapInArrow(replace, docs.schema)
