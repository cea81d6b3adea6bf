"""Offences per area and week: unusual weeks, and a forecast for planning patrols.

Both jobs count current reports on a calendar without gaps, so quiet weeks
weigh in as zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.calendar import add_weeks, week_of, weekly_counts
from blotter.plans import sqltext as q
from blotter.plans.offences import current, reports
from blotter.session import checkpointed

# Weeks after which a past week counts half, tried by the forecast; the shortest follows changes
# fastest, the longest smooths chance most.
HALF_LIVES = (4, 13, 26, 52, 104)
TESTED_WEEKS = 8


def _occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return current(reports(spark, base_dir), ["area_name", "occurred_at"]).where(F.col("occurred_at").isNotNull())


# ---------------------------------------------------------------- spikes

def spikes(counts: DataFrame, key: str, value: str, weeks: int = 8, deviations: int = 3) -> DataFrame:
    """Weeks whose count exceeds the mean of the weeks before by more than so many deviations.

    ``counts`` has one row for every key and week. A week is compared with
    the ``weeks`` before it; the first ones of the calendar are not tested.
    The comparison runs on whole numbers (both sides times ``weeks``,
    squared), so a count exactly at the limit never passes by rounding.
    """
    before = Window.partitionBy(key).orderBy("week_start").rowsBetween(-weeks, -1)
    based = counts.select(key, "week_start", value, F.count(value).over(before).alias("_n"),
                          F.sum(value).over(before).alias("_sum"),
                          F.sum(F.col(value) * F.col(value)).over(before).alias("_squares"))
    excess = F.col(value) * weeks - F.col("_sum")
    variance = F.col("_squares") * weeks - F.col("_sum") * F.col("_sum")
    unusual = (excess > 0) & (excess * excess > variance * deviations * deviations)
    return based.where((F.col("_n") == weeks) & unusual).select(
        key, "week_start", value, (F.col("_sum") / weeks).alias("baseline_mean"),
        (F.sqrt(variance) / weeks).alias("baseline_deviation"))


def weekly_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks with unusually many current reports in an area, against its eight weeks before."""
    return spikes(weekly_counts(_occurrences(spark, base_dir), "area_name", "occurred_at", "reports"),
                  "area_name", "reports")


WEEKLY_SPIKE_ALERTS_SQL = f"""
WITH c AS (SELECT area_name, CAST(date_trunc('week', occurred_at) AS DATE) AS week_start, COUNT(*) AS n
  FROM {q.CURRENT_OFFENCES} WHERE occurred_at IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(week_start) FROM c), (SELECT MAX(week_start) FROM c),
  INTERVAL 7 DAY)) AS DATE) AS week_start),
full_weeks AS (SELECT a.area_name, d.week_start, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT area_name FROM c) a
  CROSS JOIN days d LEFT JOIN c ON c.area_name = a.area_name AND c.week_start = d.week_start),
pairs AS (SELECT w.area_name, w.week_start, w.n, CAST(b.n AS HUGEINT) AS b FROM full_weeks w JOIN full_weeks b
  ON b.area_name = w.area_name AND b.week_start BETWEEN w.week_start - 56 AND w.week_start - 7)
SELECT area_name, week_start, n AS reports, SUM(b) / 8 AS baseline_mean, stddev_pop(b) AS baseline_deviation FROM pairs
GROUP BY ALL HAVING COUNT(*) = 8 AND 8 * n > SUM(b) AND (8 * n - SUM(b)) ** 2 > 9 * (8 * SUM(b * b) - SUM(b) ** 2)"""


# ---------------------------------------------------------------- forecast

def _level(half_life: int) -> Column:
    """Mean count before an origin week, recent weeks weighing more; NULL without earlier weeks."""
    weight = F.when(F.col("_age") >= 0, F.pow(F.lit(0.5), F.col("_age") / half_life))
    return F.try_divide(F.sum(F.col("_count") * weight), F.sum(weight))


def levels(counts: DataFrame, key: str, value: str, origins: Column) -> DataFrame:
    """Each key's smoothed level at the end of every origin week, one per half-life.

    Also holds how the tested weeks after each origin came out (their sum and
    sum of squares), from which the squared error of any level follows.
    """
    aged = counts.select(key, F.col(value).alias("_count"), "week_start", F.explode(origins).alias("origin")) \
        .withColumn("_age", F.datediff("origin", "week_start") / 7)
    tested = F.when(F.col("_age").between(-TESTED_WEEKS, -1), F.col("_count"))
    return aged.groupBy(key, "origin").agg(
        F.array(*[F.struct(F.lit(h).alias("half_life"), _level(h).alias("level")) for h in HALF_LIVES]).alias("levels"),
        F.count(tested).alias("weeks"), F.sum(tested).alias("total"), F.sum(tested * tested).alias("squares"))


def weekly_forecast(events: DataFrame, key: str, at: str, ahead: int = 4, trials: int = 12) -> DataFrame:
    """Expected events per key and week: the last eight whole weeks again, and ``ahead`` more.

    The forecast is each key's exponentially weighted mean. How fast old
    weeks lose weight is chosen for all keys together: the half-life with the
    smallest squared error in ``trials`` earlier forecasts of eight weeks,
    none of which sees the last eight weeks. Those are forecast from what
    came before them; the weeks to come from everything up to the last whole
    week. Columns: ``key``, week_start, actual (NULL for weeks to come), forecast.
    """
    latest = checkpointed(events.agg(F.max(F.to_date(at)).alias("day")), "latest-day")
    last = add_weeks(week_of(F.date_add(latest.select("day").scalar(), 1)), -1)
    counts = checkpointed(weekly_counts(events, key, at, "actual").withColumn("last_week", last), "weekly-history")
    whole = counts.where(F.col("week_start") <= F.col("last_week"))
    origins = F.transform(F.sequence(F.lit(0), F.lit(trials + 1)), lambda i: F.date_add(F.col("last_week"), -56 * i))
    smoothed = checkpointed(levels(whole, key, "actual", origins).join(
        counts.select(key, "last_week").distinct(), key), "weekly-levels")

    tried = smoothed.where(F.col("origin") < F.date_add("last_week", -56)).select(
        "weeks", "total", "squares", F.inline("levels")).where(F.col("level").isNotNull())
    error = F.col("squares") - 2 * F.col("level") * F.col("total") + F.col("weeks") * F.col("level") * F.col("level")
    best = tried.groupBy("half_life").agg(F.sum(error).alias("error")) \
        .agg(F.min_by("half_life", F.struct("error", -F.col("half_life")))).scalar()
    chosen = F.try_element_at(F.map_from_entries("levels"), F.coalesce(best, F.lit(max(HALF_LIVES))))
    forecasts = smoothed.where(F.col("origin") >= F.date_add("last_week", -56)).select(
        key, "last_week", "origin", F.coalesce(chosen, F.lit(0.0)).alias("forecast"))
    weeks_on = F.when(F.col("origin") == F.col("last_week"), F.lit(ahead)).otherwise(F.lit(TESTED_WEEKS))
    rows = forecasts.select(key, "forecast", F.explode(F.transform(
        F.sequence(F.lit(1), weeks_on), lambda i: F.date_add(F.col("origin"), 7 * i))).alias("week_start"))
    return rows.join(whole.select(key, "week_start", "actual"), [key, "week_start"], "left") \
        .select(key, "week_start", "actual", "forecast")


def weekly_area_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of each area's current reports for four weeks, beside the last eight weeks' forecasts and counts."""
    return weekly_forecast(_occurrences(spark, base_dir), "area_name", "occurred_at")
