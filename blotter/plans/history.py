"""All delivered versions of the offence reports: periods of validity and clearance times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.timecols import MICROS_PER_DAY, micros_between
from blotter.operators.quantiles import exact_median
from blotter.operators.versions import drop_copies
from blotter.plans import sqltext as q
from blotter.plans.offences import KEY, UPDATED, category, reports
from blotter.session import checkpointed, fresh_dir

UNDER_INVESTIGATION = "IC"


# ---------------------------------------------------------------- periods of validity

def with_validity(deliveries: DataFrame, key: str, updated: str) -> DataFrame:
    """Number each key's versions from 1 and give each the time its successor replaced it.

    Deliveries equal in both columns are copies and collapse in every task
    before the rows are moved. A version holds from ``updated``, inclusive,
    to ``valid_to``, exclusive; the latest has no ``valid_to``.
    """
    in_order = Window.partitionBy(key).orderBy(updated)
    return drop_copies(deliveries).select("*", F.row_number().over(in_order).alias("version"),
                                          F.lead(updated).over(in_order).alias("valid_to"))


def as_of(history: DataFrame, moment: Column, updated: str = UPDATED) -> DataFrame:
    """The versions that were valid at ``moment``, at most one per key."""
    return history.where((F.col(updated) <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def offence_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every report with its period of validity, stored in order of report and time."""
    path = fresh_dir(spark, "offence_report_history")
    with_validity(reports(spark, base_dir), KEY, UPDATED).sortWithinPartitions(KEY, UPDATED).write.parquet(path)
    return spark.read.parquet(path)


OFFENCE_REPORT_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY report_id ORDER BY updated_at) AS INTEGER) AS version,
  lead(updated_at) OVER (PARTITION BY report_id ORDER BY updated_at) AS valid_to
FROM (SELECT DISTINCT ON (report_id, updated_at) * FROM offence_reports)"""


# ---------------------------------------------------------------- clearance

def clearance(deliveries: DataFrame) -> DataFrame:
    """Reports that began under investigation: report_id, category, and days_micros to the first other status.

    One aggregation per report. Since the earliest version is under
    investigation, the earliest version with another status is the first
    change; later returns don't matter. The time is NULL while none came.
    """
    changed = F.when(~F.col("status").eqNullSafe(UNDER_INVESTIGATION), F.col(UPDATED))
    seen = deliveries.groupBy(KEY).agg(
        F.min_by("status", UPDATED).alias("status"), F.min(UPDATED).alias("_opened"), F.min(changed).alias("_cleared"),
        F.max_by("description", UPDATED).alias("description"))
    return seen.where((F.col("status") == UNDER_INVESTIGATION) & F.col("description").isNotNull()) \
        .select(KEY, category(), micros_between("_opened", "_cleared").alias("days_micros"))


def clearance_time_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: reports put under investigation, those cleared, their share and the median days it took."""
    opened = checkpointed(clearance(reports(spark, base_dir).select(KEY, UPDATED, "status", "description")), "opened-reports")
    counts = opened.groupBy("category").agg(F.count(F.lit(1)).alias("opened"), F.count("days_micros").alias("cleared"))
    medians = exact_median(opened, "category", "days_micros", MICROS_PER_DAY)
    return counts.join(medians, "category", "left").select(
        "category", "opened", "cleared", (F.col("cleared") / F.col("opened")).alias("cleared_share"),
        (F.col("median") / MICROS_PER_DAY).alias("median_days"))


CLEARANCE_TIME_BY_CATEGORY_SQL = f"""
WITH v AS (SELECT DISTINCT report_id, updated_at, status, description FROM offence_reports),
r AS (SELECT report_id, arg_min(status, updated_at) AS first_status, MIN(updated_at) AS opened,
    MIN(updated_at) FILTER (status IS DISTINCT FROM 'IC') AS cleared FROM v GROUP BY 1),
c AS (SELECT {q.classify('description')} AS category, date_diff('microsecond', opened, cleared) AS took
  FROM r JOIN {q.CURRENT_OFFENCES} o USING (report_id) WHERE first_status = 'IC' AND description IS NOT NULL)
SELECT category, COUNT(*) AS opened, COUNT(took) AS cleared, COUNT(took) / COUNT(*) AS cleared_share,
  median(took) / 86400000000 AS median_days FROM c GROUP BY 1"""
