"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly. Larger sides go through
# a shuffle join, where adaptive execution still picks a broadcast if it proves small.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it: at most ``max_rows`` rows.

    The count is one cheap job over a dimension-sized frame; a frame over the bound is
    returned unhinted, so the join falls back to a shuffle join instead of shipping an
    unbounded table to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
