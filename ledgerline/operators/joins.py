"""Joins against small sides whose size is checked before broadcasting.

A side is broadcast only after counting it against a row limit; beyond the
limit the join stays a shuffle join, which adaptive execution may still turn
into a broadcast join once the shuffle stage has been measured, or split when
one key is skewed.  Only cheap frames (small input tables, or materialized
ones) should be checked this way, since the count runs a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "ledgerline.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def checked_broadcast(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(small)`` when it holds at most ``max_rows`` rows, else ``small``."""
    limit = broadcast_limit(small) if max_rows is None else max_rows
    if small.limit(limit + 1).count() <= limit:
        return F.broadcast(small)
    return small
