"""Merging a batch of changes into a keyed table.

Both merges are one shuffle on the key: the stored rows and the batch rows
are unioned and reduced per key, so the cost grows with the table plus the
batch, and a batch delivered twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.versions import latest_per_key


def upsert_latest(stored: DataFrame, batch: DataFrame, key: str, updated: str) -> DataFrame:
    """Insert new keys; replace a stored row only by a strictly later version.

    Older or equal versions never overwrite: the later ``updated`` wins per
    key, and equal versions of a key are identical rows.
    """
    return latest_per_key(stored.unionByName(batch.select(*stored.columns)), key, updated)


def replace_by_key(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the batch replace stored rows with the same key; other stored rows stay."""
    tagged = stored.withColumn("_from_batch", F.lit(0)).unionByName(
        batch.select(*stored.columns).withColumn("_from_batch", F.lit(1)))
    packed = F.struct("_from_batch", *[c for c in stored.columns if c not in keys])
    best = tagged.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in stored.columns if c not in keys]) \
               .select(*stored.columns)
