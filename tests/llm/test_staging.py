"""Staged tables last until they are removed."""

from __future__ import annotations

import os

from kavir.llm import staging


def test_remove_staged_leaves_other_folders(spark):
    kept = staging.staged(spark.range(3).toDF("id"), "test_kept")
    folder = staging._written.pop()
    gone = staging.staged(spark.range(5).toDF("id"), "test_gone")
    path = staging._written[-1]
    assert gone.count() == 5 and os.path.isdir(path)
    staging.remove_staged(spark)
    assert not os.path.exists(path) and os.path.isdir(folder) and kept.count() == 3
    staging.remove_staged(spark)
