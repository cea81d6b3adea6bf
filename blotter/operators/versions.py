"""Choosing one row per key: exact re-deliveries and superseded versions.

Both operators are aggregations with a map-side phase. A key delivered many
times (or a hot key holding a large share of the rows) is collapsed inside
every task before the shuffle, so no task ever receives all copies of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.timecols import epoch_micros


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row.

    For feeds whose rows with equal keys are identical copies, this is one
    row per key. Grouping on the (pruned) row itself keeps the aggregation a
    hash aggregation with partial combining.
    """
    return df.distinct()


def newest_first(ts: str) -> Column:
    """Sort value that puts later zone-free timestamps first (negated wall-clock microseconds)."""
    return -epoch_micros(ts)


def nulls_last(c: str) -> list[Column]:
    """Sort values for ascending order with NULLs after all values."""
    return [F.col(c).isNull(), F.col(c)]


def first_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key under ascending ``order``, all columns kept.

    Implemented as ``min(struct(order..., row...))`` per key: structs compare
    field by field, so the order values decide and the row's own columns
    break any remaining tie, which makes the choice deterministic. Returns
    the input's columns in the input's order.
    """
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("_best")[c].alias(c) for c in rest]) \
               .select(*df.columns)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], updated: str) -> DataFrame:
    """The row with the latest ``updated`` timestamp for every key."""
    return first_per_key(df, keys, [newest_first(updated)])
