"""Prompts, token ids and per-class ROC curves of multiple-choice questions."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from kavir.operators import token_ids
from kavir.plans import choices
from tests.conftest import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [(choices.few_shot_prompts, choices.FEW_SHOT_PROMPTS_SQL), (choices.one_vs_rest_roc, choices.ONE_VS_REST_ROC_SQL)],
    ids=["few_shot_prompts", "one_vs_rest_roc"],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def _encode(texts, known, max_len):
    split = {k: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())for k, t in texts}
    if known is None:
        counts = Counter(w for ws in split.values() for w in ws)
        known = {w: i + 2 for i, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w)))}
    ids = {k: [known.get(w, 1) for w in ws[:max_len]] for k, ws in split.items()}
    width = max(map(len, ids.values()))
    return {k: (v + [0] * (width - len(v)), [1] * len(v) + [0] * (width - len(v))) for k, v in ids.items()}


def test_token_ids_match_plain_encoding(spark):
    texts = [(1, "The cat the\tDOG\n"), (2, "dog  ant bee"), (3, ""), (4, None), (5, "the " * 40 + "end"), (6, " one")]
    df = spark.createDataFrame(texts, "key long, text string")
    known = spark.createDataFrame([("the", 9), ("dog", 4)], "token string, id int")
    for table, plain in ((None, None), (known, {"the": 9, "dog": 4})):
        for max_len in (512, 3):
            got = {r.key: (r.input_ids, r.attention_mask) for r in token_ids.encode_and_pad(df, ["key"], table, max_len).collect()}
            assert got == _encode(texts, plain, max_len)


def test_choice_token_ids(spark, sf0001):
    rows = choices.choice_token_ids(spark, sf0001).collect()
    stored = duck(sf0001).execute("SELECT question_id, sent1, sent2, [ending0, ending1, ending2, ending3] FROM choice_questions").fetchall()
    want = _encode([((q, i), f"{a} {b} {e}") for q, a, b, es in stored for i, e in enumerate(es)], None, 512)
    assert {(r.question_id, r.choice): (r.input_ids, r.attention_mask) for r in rows} == want
