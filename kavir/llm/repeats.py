"""Removal of long byte strings that occur more than once in a corpus.

Sorting all suffixes would move every text 200 times over. Instead each 200-byte window is
assigned to an anchor, the place in it with the smallest hash of the next ``GRAM`` bytes.
Equal windows have equal anchors, so only windows around anchors that occur again need
sorting. Those are sorted by the deep-shallow method: multikey quicksort on the first bytes,
then blind tries for the groups that still share a prefix, which compare each string with one
member of its group and branch where they first differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.key_filter import build_filter, maybe_in, slots_for
from kavir.llm.staging import read_corpus, staged

WINDOW = 200
#: Bytes that an anchor's hash covers.
GRAM = 96
#: Eight-byte steps sorted by quicksort before blind tries take over.
SHALLOW_STEPS = 4
#: Surroundings of one anchor sorted together; those of a more frequent anchor are dealt over blocks.
BLOCK_CONTEXTS = 20_000
#: Windows sorted at once.
_BATCH = 1 << 18
_CHUNK = 1 << 22
#: Filter words packed into one row.
_PAGE_WORDS = 1 << 13
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POSITION = np.uint64((1 << 23) - 1)


class Anchors:
    """Finds the anchors of a text's windows."""

    def __init__(self) -> None:
        self.letters = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        ones = np.ones(n, np.uint64)
        self.up, self.down = np.cumprod(ones * _BASE), np.cumprod(ones * _INVERSE)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(first, last, key)`` for each anchor: the windows that start from first to last are its own."""
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start in range(0, len(data) - WINDOW + 1, _CHUNK):
            first, last, key = self._find(data[start : start + _CHUNK + WINDOW - 1])
            parts.append((first + start, last + start, key))
        first, last, key = (np.concatenate(x) for x in zip(*parts))
        return first, last, key

    def _find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self._grow(2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: len(data)], out=sums[1:])
        grams = (sums[GRAM:] - sums[:-GRAM]) * self.down[: len(data) - GRAM + 1]
        grams ^= grams >> np.uint64(29)
        grams *= _BASE
        least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, WINDOW - GRAM + 1
        while width < wanted:  # minima over twice as many places, as long as they fit
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        return first, np.r_[first[1:], len(place)] - 1, grams[place[first]].view(np.int64)


def _quicksort(words: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of windows by their first ``SHALLOW_STEPS`` words, within ``groups``.

    All open parts are split in three around a pivot at once; those equal to the pivot go on
    with the next word. ``groups`` ascend. Returns the windows that share all these words with
    another one, and their group, with equal ones side by side.
    """
    rng = np.random.default_rng(11)
    rows = np.arange(len(starts))
    size = np.diff(np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])) if len(rows) else np.zeros(0, np.int64)
    depth = np.zeros(len(size), np.int64)
    done = [np.zeros(0, np.int64)]
    sizes = [np.zeros(0, np.int64)]
    while True:
        own = np.repeat(np.arange(len(size)), size)
        sorted_, alone = depth == SHALLOW_STEPS, size < 2
        done.append(rows[(sorted_ & ~alone)[own]])
        sizes.append(size[sorted_ & ~alone])
        still = ~sorted_ & ~alone
        rows, size, depth = rows[still[own]], size[still], depth[still]
        if not len(rows):
            break
        own = np.repeat(np.arange(len(size)), size)
        word = words[starts[rows] + 8 * depth[own]]
        pivot = word[np.cumsum(size) - size + rng.integers(0, size)][own]
        part = 3 * own + (word >= pivot) + (word > pivot)
        size = np.bincount(part, minlength=3 * len(size))
        place = np.cumsum(size) - size
        moved = np.empty_like(rows)
        for side in range(3):
            mine = np.flatnonzero(part % 3 == side)
            of_side = size[side::3]
            moved[np.arange(len(mine)) + np.repeat(place[side::3] - (np.cumsum(of_side) - of_side), of_side)] = rows[mine]
        rows, depth = moved, np.repeat(depth, 3) + np.tile([0, 1, 0], len(depth))
    size = np.concatenate(sizes)
    return np.concatenate(done), np.repeat(np.arange(len(size)), size)


def repeated_windows(data: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the windows ``data[start:start + WINDOW]`` equal another one of their group.

    The second array leaves out one of each set of equal windows. ``groups`` ascend.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    # The eight bytes from each place on as one number, the first byte leading.
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(np.uint64)[:, 0].byteswap()
    found, copy = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    rows, group = _quicksort(words, starts, groups)
    steps = 8 * np.arange(SHALLOW_STEPS, WINDOW // 8)
    while len(rows):  # one level of all blind tries
        new = np.r_[True, group[1:] != group[:-1]]
        leader = np.flatnonzero(new)
        own = words[starts[rows][:, None] + steps]
        differs = own != own[leader[np.cumsum(new) - 1]]
        equal = ~differs.any(1)
        sizes = np.add.reduceat(equal, leader)
        same = equal & (np.repeat(sizes, np.diff(np.r_[leader, len(rows)])) > 1)
        found[rows[same]] = True
        copy[rows[same & ~new]] = True
        at = differs.argmax(1)[~equal]
        branch = own[np.flatnonzero(~equal), at]
        rows, group = rows[~equal], group[~equal]
        order = np.lexsort((branch, at, group))
        rows, group, at, branch = rows[order], group[order], at[order], branch[order]
        new = np.ones(len(rows), bool)
        new[1:] = (group[1:] != group[:-1]) | (at[1:] != at[:-1]) | (branch[1:] != branch[:-1])
        group = np.cumsum(new) - 1
        several = np.bincount(group, minlength=1)[group] > 1
        rows, group = rows[several], group[several]
    return found, copy


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true values."""
    edges = np.diff(np.r_[0, flags.astype(np.int8), 0])
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _anchor_keys(texts: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors()
        for b in batches:
            for t in b.column(0).to_pylist():
                if len(t) >= WINDOW:
                    yield pa.record_batch([pa.array(anchors.find(np.frombuffer(t, np.uint8))[2])], ["k"])

    return texts.select("data").mapInArrow(keys, "k long")


def _filter_bits(keys: DataFrame, n_slots: int) -> np.ndarray:
    """One bit per slot, set where the low bits of any ``k`` point; 64 slots a number.

    Pages of the filter are packed on the workers, so the driver receives its bytes alone: at most
    32 MB in a few hundred rows.
    """
    slot = F.col("k").bitwiseAND(F.lit(n_slots - 1))
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    )
    size = min(_PAGE_WORDS, n_slots // 64)

    def pack(page: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, np.int64)
        bits[page["word"] % size] = page["bits"]
        return pd.DataFrame({"page": page["word"].iloc[:1] // size, "bits": [bits.tobytes()]})

    found = np.zeros((n_slots // 64 // size, size), np.uint64)
    for page, bits in words.groupBy(F.floor(F.col("word") / size)).applyInPandas(pack, "page long, bits binary").collect():
        found[page] = np.frombuffer(bits, np.uint64)
    return found.ravel()


def _contexts(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """``text_key, first, k, z``: the bytes of all windows of each anchor that may occur again."""
    mask = np.int64(len(bits) * 64 - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors()
        for b in batches:
            rows: list[tuple] = []
            for key, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if len(t) < WINDOW:
                    continue
                first, last, k = anchors.find(np.frombuffer(t, np.uint8))
                slot = k & mask
                maybe = (bits[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1
                for a, z, own in zip(first[maybe].tolist(), last[maybe].tolist(), k[maybe].tolist()):
                    rows.append((key, a, own, t[a : z + WINDOW]))
                if len(rows) > 20_000:
                    yield pa.record_batch([*map(pa.array, zip(*rows))], ["text_key", "first", "k", "z"])
                    rows = []
            if rows:
                yield pa.record_batch([*map(pa.array, zip(*rows))], ["text_key", "first", "k", "z"])

    return texts.select("text_key", "data").mapInArrow(cut, "text_key binary, first long, k long, z binary")


_SORTED = "k long, zh long, a long, b long, parts int, w binary"


def _sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of contexts ``k, part, parts, zh, at, z, n`` that arrive sorted by k and part.

    ``z`` starts ``at`` windows into the context ``zh``. An anchor in several parts also gets a
    row with the bytes ``w`` of one window of each set of equal ones, to compare between parts.
    """
    names = ["k", "zh", "a", "b", "parts", "w"]
    types = [pa.int64()] * 4 + [pa.int32(), pa.binary()]

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        out: list[tuple] = []
        size = np.array([len(r[5]) - WINDOW + 1 for r in rows])
        start = np.cumsum([0, *(len(r[5]) for r in rows)])[:-1]
        data = np.frombuffer(b"".join([r[5] for r in rows]), np.uint8)
        owner = np.repeat(np.arange(len(rows)), size)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        block = np.cumsum([0, *(a[:2] != b[:2] for a, b in zip(rows, rows[1:]))])
        found = np.repeat([r[6] > 1 for r in rows], size)
        copy = np.zeros(len(owner), bool)
        todo = np.flatnonzero(np.bincount(block)[block[owner]] > 1)
        if len(todo):
            again, copy[todo] = repeated_windows(data, (start[owner] + inside)[todo], block[owner][todo])
            found[todo] |= again
        end = np.cumsum(size)
        for (k, _, parts, zh, at, z, _), a, b in zip(rows, (end - size).tolist(), end.tolist()):
            for i, j in zip(*(x.tolist() for x in _runs(found[a:b]))):
                out.append((k, zh, at + i, at + j - 1, parts, None))
            if parts > 1:
                out += [(k, zh, at + i, at + i, parts, z[i : i + WINDOW]) for i in np.flatnonzero(~copy[a:b]).tolist()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 6, types)], names)

    held: list[tuple] = []
    windows = 0
    for b in batches:
        for row in zip(*(c.to_pylist() for c in b.columns)):
            if windows >= _BATCH and row[:2] != held[-1][:2]:
                yield settle(held)
                held, windows = [], 0
            held.append(row)
            windows += len(row[5]) - WINDOW + 1
    if held:
        yield settle(held)


def _sorted(contexts: DataFrame) -> DataFrame:
    contexts = contexts.select("k", "part", "parts", "zh", "at", "z", "n")
    return contexts.repartition("k", "part").sortWithinPartitions("k", "part").mapInArrow(_sort_contexts, _SORTED)


def _repeated_starts(contexts: DataFrame) -> DataFrame:
    """``k, zh, a, b``: in context ``zh`` of anchor ``k``, the windows from a to b occur again.

    The contexts of a frequent anchor are sorted in several parts. One of each set of equal
    windows of a part then meets those of the other parts, dealt by the hash of their bytes.
    """
    distinct = contexts.groupBy("k", "z").agg(F.count(F.lit(1)).alias("n")).withColumn("zh", F.xxhash64("z"))
    distinct = staged(distinct.select("k", "zh", "z", "n"), "repeat_contexts")
    counts = distinct.groupBy("k").count().filter(F.col("count") > BLOCK_CONTEXTS)
    parts = staged(counts.select("k", F.ceil(F.col("count") / BLOCK_CONTEXTS).cast("int").alias("parts")), "frequent_anchors")
    # One row per BLOCK_CONTEXTS contexts at most, so the list is small.
    dealt = distinct.join(F.broadcast(parts), "k", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumns({"part": F.pmod("zh", "parts").cast("int"), "at": F.lit(0).cast("long")})
    within = staged(_sorted(dealt), "sorted_contexts")
    single = within.filter("w IS NOT NULL").select(
        "k", F.pmod(F.xxhash64("w"), "parts").cast("int").alias("part"), F.lit(1).alias("parts"),
        "zh", F.col("a").alias("at"), F.col("w").alias("z"), F.lit(1).cast("long").alias("n"),
    )
    return within.filter("w IS NULL").unionByName(_sorted(single)).select("k", "zh", "a", "b")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        kept, spans = [], []
        for data, starts in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
            edges = np.zeros(len(data) + 1, np.int64)
            for s in starts or ():
                edges[s["a"]] += 1
                edges[s["b"] + WINDOW] -= 1
            covered = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(data, np.uint8)[~covered].tobytes())
            spans.append([{"start": i, "end": j} for i, j in zip(*(x.tolist() for x in _runs(covered)))])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch(
            [b.column(0), b.column(1), pa.array(spans, span), pa.array(kept, pa.binary())],
            ["doc_id", "data", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 200-byte string that also starts anywhere else.

    Returns ``doc_id, data, removed, kept`` per row of ``docs``: the text's UTF-8 bytes (null:
    empty), the maximal removed runs, and the other bytes joined. Strings are judged on the
    input, overlaps and repeats within one text count, and none crosses two texts. Repeated
    rows are repeats of each other.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data")).withColumn("text_key", F.unhex(F.sha2("data", 256)))
    repeated = staged(_anchor_keys(texts).groupBy("k").count().filter("count > 1").select("k"), "repeated_anchors")
    bits = _filter_bits(repeated, slots_for(repeated.count()))
    contexts = staged(_contexts(texts, bits), "anchor_contexts")
    places = contexts.select("text_key", "first", "k", F.xxhash64("z").alias("zh")).distinct()
    starts = places.join(staged(_repeated_starts(contexts), "repeated_starts"), ["k", "zh"]).groupBy("text_key").agg(
        F.collect_list(F.struct((F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b")).alias("b"))).alias("s")
    )
    starts = staged(starts, "repeats_by_text")
    n_slots = slots_for(starts.count())
    keys = staged(build_filter(starts, "text_key", n_slots), "texts_with_repeats")
    rows = maybe_in(texts, F.col("text_key"), keys, n_slots, "maybe")
    cut = rows.filter("maybe").join(starts, "text_key", "left").select("doc_id", "data", "s")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start:bigint,end:bigint>>"
    cut = cut.mapInArrow(_remove, f"doc_id {id_type}, data binary, removed {spans}, kept binary")
    whole = rows.filter(~F.col("maybe")).select(
        "doc_id", "data", F.array().cast(spans).alias("removed"), F.col("data").alias("kept")
    )
    return whole.unionByName(cut)


def repeat_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of every text of ``documents`` is repeated, and the digest of the rest."""
    size = F.octet_length("data").cast("long")
    return remove_repeats(read_corpus(spark, base, "documents")).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
