"""Exact medians of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import checkpointed


def exact_median(df: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """The median of an integer column per group, as a double: ``group``, median.

    The mean of the two middle values for an even number of rows. Equal
    values are counted together, the counts are summed into bins ``width``
    wide, and running totals over a group's bins tell which bins hold the
    middle rows. Only the values of those bins are put in order. NULL values
    are left out; groups without others have no row.
    """
    counts = checkpointed(df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value"))
                          .agg(F.count(F.lit(1)).alias("_rows")), "value-counts") \
        .withColumn("_bin", F.floor(F.col("_value") / width))
    in_order = Window.partitionBy(group).orderBy("_bin")
    bins = counts.groupBy(group, "_bin").agg(F.sum("_rows").alias("_in_bin")) \
        .withColumn("_until", F.sum("_in_bin").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_all", F.sum("_in_bin").over(Window.partitionBy(group)))
    # Places of the two middle rows, counted from 1; equal for an odd number of rows.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    before = F.col("_until") - F.col("_in_bin")
    middle = bins.where((before < high) & (F.col("_until") >= low)) \
        .select(group, "_bin", before.alias("_before"), low.alias("_low"), high.alias("_high"))
    within = Window.partitionBy(group, "_bin").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(middle, [group, "_bin"]) \
        .withColumn("_last", F.col("_before") + F.sum("_rows").over(within)) \
        .withColumn("_first", F.col("_last") - F.col("_rows") + 1)

    def at(place: str):
        return F.max(F.when(F.col(place).between(F.col("_first"), F.col("_last")), F.col("_value")))
    return placed.groupBy(group).agg(((at("_low") + at("_high")) / 2).alias("median"))
