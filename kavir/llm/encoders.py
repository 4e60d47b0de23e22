"""Tokenizers over whole texts that remember the ids of units they have seen.

A text is cut where no token can cross, so each unit is tokenized once per worker. New
units of a batch are merged together by :class:`kavir.llm.bpe.MergeTable`. Ids are
little-endian unsigned 32-bit integers in bytes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from kavir.llm import bpe

#: Units a worker remembers, about 80 MB. Common ones come early; once full, the rest is
#: encoded each time it occurs.
MOST_KNOWN = 300_000
#: Characters encoded at once.
CHUNK = 1 << 21


def take_runs(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``ids`` one after the other, and the bounds between them."""
    first, length = (np.cumsum(sizes) - sizes)[which], sizes[which]
    bounds = np.r_[0, np.cumsum(length)]
    return ids[np.repeat(first - bounds[:-1], length) + np.arange(bounds[-1])], bounds


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and how many each has."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8), sizes


class Encoder:
    """Encodes texts from units; subclasses say how texts are cut and pieces begin.

    The ids of the units in ``known`` lie one after the other in ``ids``, ``sizes`` of each.
    """

    merges: bpe.MergeTable

    def __init__(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def units(self, texts: pa.Array) -> pa.Array:
        """The units of each text, as an array of lists."""
        raise NotImplementedError

    def pieces(self, units: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """What is merged by itself, for all units one after the other, and how many each has."""
        raise NotImplementedError

    def first_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces before merging, and how many each has."""
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, a few million characters at a time."""
        out, start, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= CHUNK or i + 1 == len(texts):
                out += self._encode(self.units(pa.array(texts[start : i + 1], pa.string())))
                start, size = i + 1, 0
        return out

    def _encode(self, cut: pa.Array) -> list[bytes]:
        """Look up each distinct unit once, then lay out the ids of all units by number."""
        numbered = cut.flatten().dictionary_encode()
        units = numbered.dictionary
        place = pc.fill_null(pc.index_in(units, self.known), -1).to_numpy().astype(np.int64)
        unseen = place < 0
        ids, sizes = self.ids, self.sizes
        if unseen.any():
            new = units.filter(pa.array(unseen))
            place[unseen] = len(sizes) + np.arange(len(new))
            fresh = self._merged(new)
            ids, sizes = np.concatenate([ids, fresh[0]]), np.concatenate([sizes, fresh[1]])
            if len(self.known) < MOST_KNOWN:
                self.known, self.ids, self.sizes = pa.concat_arrays([self.known, new]), ids, sizes
        every, bounds = take_runs(ids, sizes, place[numbered.indices.to_numpy()])
        every = every.astype("<u4", copy=False)
        ends = bounds[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        return [every[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def _merged(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units, and how many each has; equal pieces are merged once."""
        pieces, counts = self.pieces(units)
        numbered = pieces.dictionary_encode()
        ids, bounds = take_runs(*self.merges.merge(*self.first_ids(numbered.dictionary)), numbered.indices.to_numpy())
        return ids, np.diff(bounds[np.r_[0, np.cumsum(counts)]])


class ByteEncoder(Encoder):
    """Byte-level BPE from a file of base64 tokens and ranks, each match of ``pattern`` by itself."""

    def __init__(self, ranks: bytes, pattern: str):
        super().__init__()
        self.merges, self.byte_ids, self.tokens = bpe.load_ranks(ranks)
        self.find = regex.compile(pattern).findall
        self.cut = re.compile(r"(?<=\S)(?= )").split

    def units(self, texts: pa.Array) -> pa.Array:
        # A token never holds a space after another kind of character. Runs of spaces stay whole.
        if pc.any(pc.match_substring_regex(texts, "  |\\x00")).as_py():
            return pa.array([self.cut(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        return pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")

    def pieces(self, units: pa.Array) -> tuple[pa.Array, np.ndarray]:
        found = [*map(self.find, units.to_pylist())]
        return pa.array(chain.from_iterable(found), pa.string()), np.fromiter(map(len, found), np.int64, len(found))

    def first_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, sizes = bytes_of(pieces)
        return self.byte_ids[data], sizes

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class WordEncoder(Encoder):
    """BPE with word ends from a tokenizer's JSON: lower case, white space dropped."""

    def __init__(self, definition: str):
        super().__init__()
        self.merges, self.inner, self.last = bpe.load_word_merges(definition)
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        # No unit holds a line feed and no piece white space, so line feeds can mark where units end.
        self.find = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n").findall

    def units(self, texts: pa.Array) -> pa.Array:
        return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")

    def pieces(self, units: pa.Array) -> tuple[pa.Array, np.ndarray]:
        out = []
        for i, part in enumerate(self.split_special("\n".join([*units.to_pylist(), ""]))):
            if i % 2:
                out.append(part)
            else:  # lower case character by character: a final sigma is not special
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                out += self.find(part.lower())
        found = pa.array(out, pa.string())
        end = pc.equal(found, "\n")
        return found.filter(pc.invert(end)), np.diff(np.flatnonzero(end), prepend=-1) - 1

    def first_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, sizes = bytes_of(pieces)
        ids, ends = self.inner[data], np.cumsum(sizes)
        ids[ends - 1] = self.last[data[ends - 1]]
        keep = np.ones(len(ids), bool)
        for text, token in self.special.items():
            if (i := pieces.index(text).as_py()) >= 0:  # one id for the whole piece
                keep[ends[i] - len(text) + 1 : ends[i]] = False
                ids[ends[i] - len(text)], sizes[i] = token, 1
        return ids[keep], sizes


@lru_cache(maxsize=1)
def byte_encoder(ranks: bytes, pattern: str) -> ByteEncoder:
    return ByteEncoder(ranks, pattern)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)
