"""Near-duplicate documents by SimHash, with a covering code as meeting points.

Two 64-bit fingerprints with at most three differing bits agree in one 32-bit half up to
one bit. The words of a covering code of radius one are the anchors of a half: every half
lies within one bit of an anchor. A fingerprint is sent to all anchors within two bits
(covering radius plus the one bit that may differ), so linked fingerprints always meet.
Fingerprints are compared per anchor, and connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.key_filter import build_filter, maybe_in, slots_for
from kavir.llm.staging import read_corpus, staged
from kavir.operators.graph import connected_components

SHINGLE_WORDS = 3
#: The halves argument holds for up to three differing bits.
MOST_BITS = 3
#: Fingerprints compared in one group; an anchor with more is split into pairs of blocks.
LARGEST_BLOCK = 100_000
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is 1 if set in over half of their hashes.

    Letters A-Z are lowered; words are parted by spaces, tabs and line breaks. A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, shingles)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, fp``: SimHash (as a signed long) and digest of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([fingerprint(t, shingle_words) for t in b.column(2).to_pylist()], np.uint64)
            yield pa.record_batch([b.column(0), b.column(1), pa.array(fp.view(np.int64))], ["doc_id", "text_key", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), "text")
    return texts.mapInArrow(hashed, f"doc_id {id_type}, text_key binary, fp long")


def _text_key(text):
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


#: For each bit of a syndrome, the positions (from 1, in a 31-bit word) whose number has that bit.
_CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> b & 1) for b in range(5)]


def _flip(words: np.ndarray, position: np.ndarray) -> np.ndarray:
    """The words with the bit at ``position`` (from 1) flipped; unchanged at position 0."""
    bit = np.uint32(1) << (np.maximum(position, 1) - 1).astype(np.uint32)
    return np.where(position > 0, words ^ bit, words)


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits of each 32-bit value, as ``(row, anchor)``.

    The code is the Hamming code on the lower 31 bits with a free top bit. Its words have
    syndrome zero, and flipping the bit that a syndrome names leads to the nearest word.
    """
    syndrome = sum((np.bitwise_count(half & np.uint32(m)).astype(np.int64) & 1) << b for b, m in enumerate(_CHECKS))
    line, nearest = np.arange(len(half)), _flip(half, syndrome)
    rows, found = [line, line], [nearest, nearest ^ np.uint32(1 << 31)]
    for i in range(1, 32):  # two flipped bits, i and a later one, that combine to the syndrome
        other = syndrome ^ i
        ok = (syndrome != 0) & (other > i)
        rows.append(line[ok])
        found.append(_flip(half[ok] ^ np.uint32(1 << (i - 1)), other[ok]))
    return np.concatenate(rows), np.concatenate(found)


def _meetings(prints: DataFrame) -> DataFrame:
    """``anchor, fp``: every distinct fingerprint at each of its anchors, for both halves."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = b.column(0).to_numpy()
            words = fp.view(np.uint64)
            for side in (0, 1):
                rows, anchor = anchors((words >> np.uint64(32 * side)).astype(np.uint32))
                key = anchor.astype(np.int64) * 2 + side
                yield pa.record_batch([pa.array(key), pa.array(fp[rows])], ["anchor", "fp"])

    return prints.select("fp").mapInArrow(replicate, "anchor long, fp long")


def star_links(prints: np.ndarray, most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """``(smallest, member)`` for all members of what the group's near fingerprints connect.

    Each fingerprint is compared with those not reached yet, so a dense group costs little
    more than its size and never yields all of its pairs.
    """
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        members = list(reached)
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count((rest ^ np.int64(x)).view(np.uint64)) <= most_bits
            if near.any():
                found = rest[near].tolist()
                members += found
                reached += found
                rest = rest[~near]
        smallest = min(members)
        links += [(smallest, x) for x in members if x != smallest]
    return links


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside groups of rows ``anchor, blocks, fp`` that arrive sorted by group."""

    def links(keys: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        sizes = np.diff(np.r_[starts, len(fp)])
        two = starts[sizes == 2]
        near = np.bitwise_count((fp[two] ^ fp[two + 1]).view(np.uint64)) <= MOST_BITS
        pair = fp[two[near]], fp[two[near] + 1]
        src, dst = [np.minimum(*pair)], [np.maximum(*pair)]
        for a, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if found := star_links(fp[a : a + n]):
                pairs = np.array(found, np.int64)
                src.append(pairs[:, 0])
                dst.append(pairs[:, 1])
        return pa.record_batch([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    keys, fp = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    for b in batches:
        keys = np.concatenate([keys, np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()], 1)])
        fp = np.concatenate([fp, b.column(2).to_numpy()])
        if len(fp):  # the last group may go on in the next batch
            last = int(np.argmax((keys == keys[-1]).all(1)))
            if last:
                yield links(keys[:last], fp[:last])
                keys, fp = keys[last:], fp[last:]
    if len(fp):
        yield links(keys, fp)


def near_links(prints: DataFrame) -> DataFrame:
    """``src, dst``: links that connect all distinct fingerprints at three bits or fewer.

    A fingerprint may meet the same group at many anchors and be linked to another smallest
    member at each. It keeps the first of these, and the others are linked to that one, which
    leaves about one link a fingerprint.
    """
    met = staged(_meetings(prints), "simhash_meetings")
    crowded = met.groupBy("anchor").count().filter(F.col("count") > LARGEST_BLOCK)
    # At most 34 rows per fingerprint over LARGEST_BLOCK: a table small enough to broadcast.
    met = met.join(F.broadcast(crowded), "anchor", "left").withColumn(
        "parts", F.coalesce(F.ceil(F.col("count") / LARGEST_BLOCK), F.lit(1)).cast("long")
    )
    block = F.pmod(F.xxhash64("fp"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.least(block, other) * F.col("parts") + F.greatest(block, other),
    )
    groups = met.select("anchor", F.explode(pairs).alias("blocks"), "fp")
    stars = (
        groups.repartition("anchor", "blocks")
        .sortWithinPartitions("anchor", "blocks")
        .mapInArrow(_group_links, "src long, dst long")
    )
    met_by = stars.groupBy("dst").agg(F.array_sort(F.collect_set("src")).alias("all"))
    others = met_by.select("all").filter(F.size("all") > 1).distinct()
    return (
        met_by.select(F.col("all")[0].alias("src"), "dst")
        .unionByName(others.select(F.col("all")[0].alias("src"), F.explode(F.slice("all", 2, F.size("all"))).alias("dst")))
        .distinct()
    )


def _components(prints: DataFrame) -> DataFrame:
    """``fp, label, component_id, members`` for each distinct fingerprint of ``doc_id, fp`` rows.

    ``label`` names the component, ``component_id`` is the smallest ``doc_id`` of the component (nulls aside), ``members``
    its number of documents.
    """
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "simhash_prints")
    links = staged(near_links(distinct), "simhash_links").withColumn("g", F.lit(0))
    nodes = links.select("g", F.explode(F.array("src", "dst")).alias("node"))
    labels = connected_components(nodes, links).select(F.col("node").alias("fp"), "label")
    labelled = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    whole = labelled.groupBy("label").agg(F.min("first").alias("component_id"), F.sum("n").alias("members"))
    return labelled.join(whole, "label").select("fp", "label", "component_id", "members")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in three bits or fewer, and grouped
    with all they reach. Null text counts as empty; texts without words share fingerprint
    zero and link like any other.
    """
    prints = staged(fingerprints(docs, shingle_words).select("doc_id", "fp"), "simhash_documents")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return prints.join(_components(prints), "fp").select("doc_id", digits, "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group, the smallest ``doc_id``, all columns unchanged.

    Only rows whose text may belong to a group of several are shuffled; the rest pass
    straight through. Of rows that share the smallest id, the smallest text digest stays.
    """
    prints = staged(fingerprints(docs, shingle_words), "simhash_documents")
    grouped = prints.join(_components(prints).filter("members > 1"), "fp")
    members = staged(grouped.select("text_key", "label").distinct(), "simhash_members")
    n_slots = slots_for(members.count())
    keys = staged(build_filter(members, "text_key", n_slots), "simhash_member_slots")
    rows = docs.select(F.struct("*").alias("doc")).withColumn("text_key", _text_key(F.col("doc.text")))
    rows = maybe_in(rows, F.col("text_key"), keys, n_slots, "maybe")
    suspects = rows.filter("maybe").join(members, "text_key", "left")
    # A false positive has no group and stands for itself.
    alone = F.when(F.col("label").isNull(), F.col("text_key")).alias("alone")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("text_key"))
    best = suspects.groupBy("label", alone).agg(F.min_by("doc", order).alias("doc"))
    return rows.filter(~F.col("maybe")).select("doc.*").unionByName(best.select("doc.*"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every row of ``documents``."""
    return near_copy_groups(read_corpus(spark, base, "documents"))
