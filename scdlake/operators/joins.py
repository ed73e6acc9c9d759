"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``
    unchanged, so the join falls back to a shuffle join (where adaptive
    execution splits skewed partitions).  Counting is one extra pass over a
    side that is small by assumption."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
