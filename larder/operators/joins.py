"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a frame may have to be broadcast by ``checked_broadcast``; at about a
# hundred bytes per row this keeps a broadcast in the tens of megabytes.
BROADCAST_MAX_ROWS = 500_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it really has at most ``max_rows`` rows.

    The frame is materialized by a reliable checkpoint (so the count and the
    later join read the same rows) and counted; above the limit it is returned
    unmarked and the join falls back to a shuffled join.
    """
    from larder.session import work_root

    work_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return F.broadcast(fixed)
    return fixed
