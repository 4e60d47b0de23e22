"""Counts after edits against counting the edited text anew."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kavir.llm import token_counts
from kavir.llm.byte_bpe import PATTERN, read_ranks
from kavir.llm.encoders import byte_encoder

TEXT = st.text(st.sampled_from("ab e's \n.1é"), max_size=60)


@settings(max_examples=300, deadline=None)
@given(TEXT, st.lists(st.tuples(st.integers(0, 60), st.integers(0, 30), TEXT), max_size=4), st.booleans())
def test_edits(text, edits, count_each):
    encoder = byte_encoder(read_ranks(), PATTERN)
    segments = token_counts.segments_of(text, 5)
    tree = token_counts.CountTree(segments, [len(x) // 4 for x in encoder.encode(segments)])
    for start, length, insert in edits:
        start = min(start, len(text))
        text = token_counts.edit(tree, text, start, min(start + length, len(text)), insert)
        assert tree.chars[1] == len(text)
        if count_each:
            token_counts.recount([tree], [text], encoder)
            assert tree.tokens[1] == len(encoder.encode([text])[0]) // 4
    token_counts.recount([tree], [text], encoder)
    assert tree.tokens[1] == len(encoder.encode([text])[0]) // 4


def test_documents(spark, odd_docs):
    rows = [(i, r.text, [(0, 1, "x y"), (2, 9, None)]) for i, r in enumerate(odd_docs.collect())] + [(99, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,insert:string>>")
    encoder = byte_encoder(read_ranks(), PATTERN)
    for r in token_counts.count_edited(docs, read_ranks()).collect():
        text = next(t for i, t, _ in rows if i == r.doc_id) or ""
        new = text if r.doc_id == 99 else "x y" + text[1:]
        new = new if r.doc_id == 99 else new[:2] + new[9:]
        assert r.n_tokens == len(np.frombuffer(encoder.encode([text])[0], "<u4"))
        assert r.edited_tokens == len(encoder.encode([new])[0]) // 4

    # The next edits start from the kept sums: only the segments that they touch are encoded.
    long_text = "many words of prose " * 5000
    docs = docs.unionByName(spark.createDataFrame([(100, long_text, None)], docs.schema))
    kept = token_counts.count_edited(docs, read_ranks()).select("doc_id", "text", "chars", "tokens")
    change = F.expr("array(named_struct('start', 50000, 'end', 50003, 'insert', 'new'))")
    spoiled = kept.withColumn("tokens", F.when(F.col("doc_id") != 99, F.col("tokens")))
    for stored in (kept, spoiled):
        for r in token_counts.count_edited(stored.withColumn("edits", change), read_ranks()).collect():
            assert r.edited_tokens == len(encoder.encode([r.text])[0]) // 4
            if r.doc_id == 100:
                assert r.text == long_text[:50000] + "new" + long_text[50003:] and r.encoded_chars < 1000
    assert token_counts.count_edited(docs.limit(0), read_ranks()).count() == 0
