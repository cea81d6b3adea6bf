"""Approximate answers with stated error bounds, for very large feeds.

Distinct counts use HyperLogLog sketches, quartiles a mergeable quantile
summary, shares a one-percent sample of report ids; each aggregates with a
fixed-size state per group, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize_description
from blotter.operators.aggregates import count_by, with_share
from blotter.operators.sketches import approx_distinct, approx_quartiles, frequent_items, sample_keys
from blotter.plans.offences import KEY, category, current, reports
from blotter.plans.shifts import shift_incidents
from blotter.session import checkpointed


def _normalized_descriptions(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    rows = reports(spark, base_dir).select("description", *extra).where(F.col("description").isNotNull())
    return rows.select(normalize_description("description").alias("normalized"), *extra)


def approx_distinct_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct normalised descriptions per reporting area (every delivered row)."""
    rows = _normalized_descriptions(spark, base_dir, "area_name")
    return rows.groupBy("area_name").agg(approx_distinct("normalized").alias("distinct_descriptions"))


def approx_distinct_blocks_per_ward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ward: exact incident rows and the estimated number of distinct blocks."""
    rows = shift_incidents(spark, base_dir).select("ward", "block").where(F.col("ward").isNotNull())
    return rows.groupBy("ward").agg(F.count(F.lit(1)).alias("incidents"),
                                    approx_distinct("block").alias("distinct_blocks"))


def approx_victim_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: current reports with a known victim age, and approximate age quartiles."""
    rows = current(reports(spark, base_dir), ["description", "victim_age"]) \
        .where(F.col("description").isNotNull() & (F.col("victim_age") > 0))
    out = rows.select(category(), "victim_age").groupBy("category").agg(
        F.count(F.lit(1)).alias("reports"), approx_quartiles("victim_age").alias("_q"))
    return out.select("category", "reports", *[F.col("_q")[i].cast("int").alias(n)
                                                for i, n in enumerate(("p25", "p50", "p75"))])


def approx_top_descriptions(spark: SparkSession, base_dir: str, min_share: float = 0.01, k: int = 20) -> DataFrame:
    """The most frequent normalised descriptions holding at least ``min_share`` of the rows."""
    return frequent_items(_normalized_descriptions(spark, base_dir), "normalized", min_share, k)


def sampled_category_shares(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int | None = None) -> DataFrame:
    """Category shares estimated from a random sample of current reports.

    Reports are drawn by their id before their latest versions are chosen, so
    only the sample is shuffled.
    """
    sample = checkpointed(current(sample_keys(reports(spark, base_dir), KEY, fraction, seed), ["description"]), "sampled-reports")
    return with_share(count_by(sample.where(F.col("description").isNotNull()).select(category()), "category", "sampled"), "sampled")
