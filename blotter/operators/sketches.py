"""Approximate aggregates in bounded memory: distinct counts, quantiles, samples.

Each is an aggregate whose per-group state has a fixed size (a HyperLogLog
sketch, a quantile summary), merged map-side before the shuffle, so a group
holding a large part of the rows costs one small state per task.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count: 16,384 registers, about 0.8% relative
# standard error; small sets are kept as exact coupon lists.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10,000, exact below that size.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch.
TRACKED_ITEMS = 10_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-null values of a text column.

    The sketch ignores empty strings, so '' is counted on the side.
    """
    c = F.col(c) if isinstance(c, str) else c
    empty_seen = F.max(F.when(c == "", 1).otherwise(0))
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)) + F.coalesce(empty_seen, F.lit(0))


def approx_quartiles(c: Column | str, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """[p25, p50, p75] of a numeric column from a mergeable quantile summary."""
    return F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int | None = None) -> DataFrame:
    """All rows of each key that a seeded hash picks with probability ``fraction``; no shuffle."""
    seed = random.getrandbits(62) if seed is None else seed
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000))
    return df.where(drawn < int(fraction * 1_000_000))


def frequent_items(df: DataFrame, key: str, min_share: float, k: int,
                   name: str = "estimated_rows") -> DataFrame:
    """Keys estimated to hold at least ``min_share`` of the rows, at most the k largest, with estimated counts.

    One pass keeps counters for ``TRACKED_ITEMS`` keys per task and merges
    them; an estimate is off by at most 3.5 / ``TRACKED_ITEMS`` of the rows.
    Keys must not be null.
    """
    most = int(1 / min_share) + 1
    tops = df.agg(F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(`{key}`, {most}, {TRACKED_ITEMS})").alias("_top"))
    found = tops.select("_total", F.explode("_top").alias("_item")).where(F.col("_item.count") >= F.col("_total") * min_share)
    return found.select(F.col("_item.item").alias(key), F.col("_item.count").alias(name)) \
                .orderBy(F.col(name).desc(), F.col(key).asc()).limit(k)
