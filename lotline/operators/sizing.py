"""Size-checked broadcast.

A broadcast join is only safe when the small side has a proven bound. The
bound is checked with a capped count (at most ``max_rows + 1`` rows are
counted); above it the join is left to Spark's shuffle strategies and adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
