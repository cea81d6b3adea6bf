"""Ordering, global top-k and top-k per group, with a fixed tie rule.

Ties are broken by the label ascending (code-point order), so results are
deterministic even at the k-th place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def by_measure(measure: str, labels: str | Sequence[str]) -> list[Column]:
    """Measure descending, then labels ascending."""
    return [F.col(measure).desc()] + [F.col(c).asc() for c in _cols(labels)]


def sort_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Global ascending order of the key."""
    return df.orderBy(*[F.col(c).asc() for c in _cols(keys)])


def sort_by_measure(df: DataFrame, measure: str, labels: str | Sequence[str]) -> DataFrame:
    """Global order: measure descending, ties by label ascending."""
    return df.orderBy(*by_measure(measure, labels))


def top_k(df: DataFrame, measure: str, labels: str | Sequence[str], k: int = 5) -> DataFrame:
    """The k rows with the largest measure, ties by label.

    Plans as a per-partition bounded heap followed by a merge of k rows per
    task (TakeOrderedAndProject), so no full sort and no single-partition
    shuffle of the input.
    """
    return df.orderBy(*by_measure(measure, labels)).limit(k)


def top_k_per_group(df: DataFrame, groups: str | Sequence[str], measure: str,
                    labels: str | Sequence[str], k: int, rank_name: str = "rank") -> DataFrame:
    """Keep the k best rows of every group, numbered 1..k without gaps.

    Meant for aggregated rows. Spark pushes the rank limit below the shuffle
    (a partial window group limit), so each task forwards at most k rows per
    group.
    """
    w = Window.partitionBy(*_cols(groups)).orderBy(*by_measure(measure, labels))
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))


def with_position(df: DataFrame, measure: str, labels: str | Sequence[str],
                  name: str = "position", partition: Sequence[str] = ()) -> DataFrame:
    """Make the bar order explicit: 1 for the largest measure, ties by label.

    Meant for small already-ranked results (a top-k, one row per label).
    """
    w = Window.partitionBy(*partition).orderBy(*by_measure(measure, labels)) if partition \
        else Window.orderBy(*by_measure(measure, labels))
    return df.withColumn(name, F.row_number().over(w))
