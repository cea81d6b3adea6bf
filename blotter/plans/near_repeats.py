"""How often an offence follows another of its kind close by, to judge where quick prevention pays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timecols import MICROS_PER_DAY, epoch_micros
from blotter.operators.proximity import followers
from blotter.plans import sqltext as q
from blotter.plans.offences import category, current, reports


def near_repeat_share(spark: SparkSession, base_dir: str, metres: float = 200.0, days: int = 14) -> DataFrame:
    """Per category: current reports, those within ``metres`` and ``days`` after another of the category, and their share.

    Reports without a description, time or known position are left out.
    """
    rows = current(reports(spark, base_dir), ["description", "occurred_at", "lat", "lon"]) \
        .where(~((F.col("lat") == 0) & (F.col("lon") == 0))) \
        .select(category(), "lat", "lon", epoch_micros("occurred_at").alias("at"))
    found = followers(rows, "category", "lat", "lon", "at", metres, days * MICROS_PER_DAY)
    return found.select("category", F.col("events").alias("reports"), F.col("following").alias("near_repeats"),
                        (F.col("following") / F.col("events")).alias("share"))


NEAR_REPEAT_SHARE_SQL = f"""
WITH r AS (SELECT report_id, {q.classify('description')} AS category, occurred_at AS t, lat, lon FROM {q.CURRENT_OFFENCES}
  WHERE description IS NOT NULL AND occurred_at IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
n AS (SELECT DISTINCT b.report_id FROM r a JOIN r b ON a.category = b.category AND a.t < b.t
    AND a.t >= b.t - INTERVAL 14 DAY AND abs(a.lat - b.lat) < 0.002
  WHERE 12742000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) <= 200)
SELECT category, COUNT(*) AS reports, COUNT(n.report_id) AS near_repeats, COUNT(n.report_id) / COUNT(*) AS share
FROM r LEFT JOIN n USING (report_id) GROUP BY 1"""
