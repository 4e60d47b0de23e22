"""BPE encoding and packing against public tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kavir.llm import byte_bpe, packing
from kavir.llm.encoders import byte_encoder, word_encoder


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def words():
    return Tokenizer.from_str(packing.read_tokenizer())


TEXT = st.text(st.sampled_from("ab e'st \n\t.,1²é́Σßİ👩\x1c 　ABC<|>"), max_size=40)


@settings(max_examples=400, deadline=None)
@given(TEXT)
def test_byte_ids_match_library(reference, text):
    encoder = byte_encoder(byte_bpe.read_ranks(), byte_bpe.PATTERN)
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


@settings(max_examples=400, deadline=None)
@given(TEXT)
def test_word_ids_match_library(words, text):
    (ids,) = word_encoder(packing.read_tokenizer()).encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == words.encode(text, add_special_tokens=False).ids


def test_special_token_strings_and_long_words(reference, words):
    text = "a<|endoftext|>B " + "ab" * 700 + "é" * 300
    (ids,) = word_encoder(packing.read_tokenizer()).encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == words.encode(text, add_special_tokens=False).ids
    (ids,) = byte_encoder(byte_bpe.read_ranks(), byte_bpe.PATTERN).encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)


def test_corpus_digests(spark, sf0001, reference):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = byte_bpe.token_digests(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(text)
    for r in rows:
        ids = reference.encode_ordinary(text[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()


def check_packing(pieces, texts: list[str], words) -> None:
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append(p)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 2048 and end & (end - 1) == 0  # a power of two: nothing to pad
    for doc_id, parts in documents.items():
        ids = np.array([*words.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4")
        end = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == end and p.doc_tokens == len(ids)
            end += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : end].tobytes())
        assert end == len(ids)


def test_packing(spark, sf0001, words):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    pieces = packing.packed_documents(spark, sf0001).collect()
    assert {p.doc_id for p in pieces} == set(texts)
    check_packing(pieces, texts, words)


def test_odd_rows(odd_docs, words):
    docs = odd_docs.dropDuplicates(["doc_id"]).filter("doc_id is not null")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    check_packing(packing.with_checksums(packing.pack(docs, packing.read_tokenizer())).collect(), texts, words)
    assert packing.pack(odd_docs.limit(0), packing.read_tokenizer()).count() == 0
    encoded = byte_bpe.encode_texts(odd_docs, byte_bpe.read_ranks())
    assert encoded.count() == odd_docs.count()
