"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import pytest

#: Invented texts: null, empty, blank, repeated, whitespace variants, many scripts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a b c",
    "abc",
    "a  b\nc ",
    "Straße İstanbul Σίσυφος ΟΔΟΣ",
    "one two three four five six seven",
    "one two three four five six seven",
    "emoji 👩‍👩‍👧 and   no-break em space",
    "café café",
    "'s it's we'll I'd\r\n\r\n   x",
    "12 345 6789 a1b2",
    "x" * 5000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts as documents, with a null id, a repeated row and clashing column names."""
    rows = [(i, t, "en", i, True, "k") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "abc", None, None, None, None), (3, "a b c", "en", 3, True, "k")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, n_chars long, kept boolean, text_sha256 string"
    )
