"""Grouped counts, sums, means and shares.

All are hash aggregations with a partial (map-side) phase, so a key that
holds a large part of the rows is pre-combined in every task before the
shuffle. Shares divide by a total computed as a scalar subquery, which Spark
evaluates once and inlines as a constant: no join and no single-partition
window over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.parse import exact


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; repeated rows count, and NULL or '' keys form groups."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_count_by(df: DataFrame, keys: str | Sequence[str], value: str,
                 sum_name: str = "sum", count_name: str = "count") -> DataFrame:
    """Sum and count of a numeric column per key in one pass; the sum is exact."""
    return df.groupBy(*_cols(keys)).agg(
        F.sum(exact(value)).cast("double").alias(sum_name),
        F.count(value).alias(count_name),
    )


def mean_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Unweighted arithmetic mean per key, from an exact sum divided once."""
    return df.groupBy(*_cols(keys)).agg(
        (F.sum(exact(value)).cast("double") / F.count(value)).alias(name))


def total_of(df: DataFrame, measure: str) -> Column:
    """Sum of a column over the whole frame, as a scalar-subquery column."""
    return df.agg(F.sum(measure)).scalar()


def with_share(df: DataFrame, measure: str, name: str = "share", total: Column | None = None) -> DataFrame:
    """Add measure / total; the total defaults to the measure's sum over all rows.

    A zero total gives NULL.
    """
    denominator = total_of(df, measure) if total is None else total
    return df.withColumn(name, F.try_divide(F.col(measure).cast("double"), denominator.cast("double")))


def with_share_within(df: DataFrame, measure: str, groups: str | Sequence[str],
                      name: str = "share") -> DataFrame:
    """Add measure / (sum of measure in the row's group).

    Meant for aggregated rows: each window partition holds one group's
    aggregated rows, never its raw rows.
    """
    w = Window.partitionBy(*_cols(groups))
    return df.withColumn(name, F.try_divide(F.col(measure).cast("double"),
                                            F.sum(measure).over(w).cast("double")))
