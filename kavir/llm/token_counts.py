"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments where no token can cross, and a binary tree holds sums of
their characters and tokens. An edit finds its segments by walking down the tree and marks
them and the neighbours whose boundary it may have changed. Only marked segments are encoded
again, those of many documents together, and the sums above them updated. The sums are
returned with the edited text, and the next edits start from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from kavir.llm.byte_bpe import PATTERN
from kavir.llm.encoders import ByteEncoder, byte_encoder

#: Characters of a segment, about.
SEGMENT = 256
_CUT = re.compile(r"(?<=\S)(?= )")


class CountTree:
    """Sums over segments: node 1 is the root, node i has children 2i and 2i + 1.

    ``stale`` holds the leaves whose characters changed since their tokens were counted.
    """

    def __init__(self, segments: list[str], counts: list[int]):
        self.width = 1 << max(1, len(segments) - 1).bit_length()
        self.chars, self.tokens = [0] * 2 * self.width, [0] * 2 * self.width
        self.stale: set[int] = set()
        self.put(self.chars, 0, [*map(len, segments)])
        self.put(self.tokens, 0, counts)

    @classmethod
    def stored(cls, chars: list[int], tokens: list[int]) -> CountTree:
        """The tree whose sums were kept from an earlier count."""
        tree = cls.__new__(cls)
        tree.width, tree.chars, tree.tokens, tree.stale = len(chars) // 2, chars, tokens, set()
        return tree

    def put(self, sums: list[int], first: int, values: list[int]) -> None:
        """Set consecutive leaves of ``sums`` and update the subtrees they lie in."""
        a = first + self.width
        b = a + len(values)
        sums[a:b] = values
        a, b = a // 2, (b - 1) // 2
        while a:
            for i in range(a, b + 1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]
            a, b = a // 2, b // 2

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and the leaf's first character."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def part(self, leaf: int, text: str) -> str:
        """The characters of ``text`` that the leaf holds."""
        node, start = leaf + self.width, 0
        size = self.chars[node]
        while node > 1:
            if node % 2:
                start += self.chars[node - 1]
            node //= 2
        return text[start : start + size]


def segments_of(text: str, size: int = SEGMENT) -> list[str]:
    """The text in segments of at least ``size`` characters, cut where no token can cross."""
    out, start = [], 0
    while m := _CUT.search(text, start + size):
        out.append(text[start : m.start()])
        start = m.start()
    return [*out, text[start:]]


def _count(encoder: ByteEncoder, segments: list[str]) -> list[int]:
    return [len(ids) // 4 for ids in encoder.encode(segments)]


def edit(tree: CountTree, text: str, start: int, end: int, insert: str) -> str:
    """Replace ``text[start:end]`` and mark the leaves to be counted again; returns the new text."""
    first, a = tree.find(start)
    last, b = tree.find(max(start, end - 1))
    b += tree.chars[last + tree.width]
    new = text[:start] + insert + text[end:]
    grown = len(new) - len(text)
    # A boundary holds while a space follows another kind of character; else take the neighbour in.
    while a and not _CUT.match(new, a):
        first -= 1
        a -= tree.chars[first + tree.width]
    while b + grown < len(new) and not (b + grown > a and _CUT.match(new, b + grown)):
        last += 1
        b += tree.chars[last + tree.width]
    region, leaves = new[a : b + grown], last - first + 1
    sizes = [*map(len, segments_of(region, max(SEGMENT, -(-len(region) // leaves))))]
    tree.put(tree.chars, first, sizes + [0] * (leaves - len(sizes)))
    tree.stale.update(range(first, last + 1))
    return new


def recount(trees: list[CountTree], texts: list[str], encoder: ByteEncoder) -> list[int]:
    """Encode the stale leaves of all trees at once; returns how many characters each had."""
    stale = [sorted(tree.stale) for tree in trees]
    parts = [tree.part(leaf, text) for tree, text, leaves in zip(trees, texts, stale) for leaf in leaves]
    counts = iter(_count(encoder, parts))
    for tree, leaves in zip(trees, stale):
        for leaf in leaves:
            tree.put(tree.tokens, leaf, [next(counts)])
        tree.stale.clear()
    return [sum(tree.chars[leaf + tree.width] for leaf in leaves) for tree, leaves in zip(trees, stale)]


def count_edited(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Token counts of documents before and after their edits.

    ``docs`` has ``doc_id, text, edits``, the edits an array of ``start, end, insert`` in code
    points, applied in order and clipped to the text. Null text counts as empty, null edits as
    none, and a null position as 0. It may also have ``chars`` and ``tokens``, the sums that an
    earlier call returned with this ``text``: such a document is encoded only where its edits
    touch it, one with null sums whole.

    Returns ``doc_id, n_tokens, edited_tokens, encoded_chars, text, chars, tokens``: the counts,
    how many characters the edits made it encode, and the edited text with its sums.
    """
    sums = ["chars", "tokens"] if {"chars", "tokens"} <= set(docs.columns) else []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks, pattern)
        for b in batches:
            texts = [t or "" for t in b.column(1).to_pylist()]
            kept = list(zip(*(b.column(i).to_pylist() for i in (3, 4)))) if sums else [(None, None)] * len(texts)
            cut = [None if chars and tokens else segments_of(t) for t, (chars, tokens) in zip(texts, kept)]
            counts = iter(_count(encoder, [s for segments in cut for s in segments or ()]))
            trees = [
                CountTree.stored(*old) if segments is None else CountTree(segments, [next(counts) for _ in segments])
                for segments, old in zip(cut, kept)
            ]
            before = [tree.tokens[1] for tree in trees]
            for i, (tree, edits) in enumerate(zip(trees, b.column(2).to_pylist())):
                for e in edits or ():
                    start = min(max(e["start"] or 0, 0), len(texts[i]))
                    end = min(max(e["end"] or 0, start), len(texts[i]))
                    texts[i] = edit(tree, texts[i], start, end, e["insert"] or "")
            encoded = recount(trees, texts, encoder)
            after = [tree.tokens[1] for tree in trees]
            yield pa.record_batch(
                [
                    b.column(0),
                    *(pa.array(x, pa.int64()) for x in (before, after, encoded)),
                    pa.array(texts, pa.string()),
                    *(pa.array(x, pa.list_(pa.int32())) for x in ([t.chars for t in trees], [t.tokens for t in trees])),
                ],
                ["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "text", "chars", "tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "edits", *sums).mapInArrow(
        count,
        f"doc_id {id_type}, n_tokens long, edited_tokens long, encoded_chars long, text string, chars array<int>, tokens array<int>",
    )
