"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (rates, markets) above this many rows are joined by shuffle.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is small.

    The count reads at most ``max_rows + 1`` rows.  Above the bound the frame
    is returned unhinted and the planner (with AQE) picks a shuffle join.
    Use it for plain lookup reads; for derived dimensions AQE already knows
    the real size after their aggregation and converts the join itself.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
