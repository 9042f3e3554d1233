"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every executor.  A lookup table of
# a few narrow columns stays well under 100 MB at this size.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is at most ``max_rows``.

    The count of a stored lookup table comes from Parquet footers and costs one
    small job.  A larger side is left to the planner (sort-merge join, or a
    broadcast chosen by adaptive execution from measured sizes).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
