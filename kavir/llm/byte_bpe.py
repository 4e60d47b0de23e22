"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.encoders import byte_encoder
from kavir.llm.staging import read_corpus

#: How a text is split before merging; a token never crosses two matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids``: token ids as little-endian unsigned 32-bit integers. Null text: no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks, pattern)
        for b in batches:
            ids = encoder.encode([t or "" for t in b.column(1).to_pylist()])
            yield pa.record_batch([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks, pattern)
        for b in batches:
            data = pa.array([encoder.decode(x or b"") for x in b.column(1).to_pylist()], pa.binary())
            yield pa.record_batch([b.column(0), b.column(1), data], ["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, decoded binary")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every text of ``documents``."""
    ranks = read_ranks()
    decoded = decode_ids(encode_texts(read_corpus(spark, base, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
