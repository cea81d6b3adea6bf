"""Sending a side of a join to every task only where its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Rows of a few fixed-width columns; about 50 MB at most.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored table of fixed-width columns for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    Counting a stored Parquet table reads only its footers. Larger tables are
    joined by shuffling both sides.
    """
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
