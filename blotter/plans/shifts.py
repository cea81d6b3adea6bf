"""City incidents labelled with a work shift (DAY, EVENING, MIDNIGHT).

Some complaint numbers are delivered twice as identical rows; analyses of
distinct incidents take a distinct over the pruned columns they need. Shift
labels arrive in mixed case and padding: the raw label is kept verbatim for
the time-of-day ranking and folded for the yearly and audit tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parse import year_before
from blotter.functions.text import folded_key
from blotter.functions.timecols import epoch_micros, micros_between
from blotter.operators.aggregates import count_by, with_share_within
from blotter.operators.ranking import top_k
from blotter.plans import sqltext as q
from blotter.session import fresh_dir
from blotter.tables import SHIFT_INCIDENTS, read_table

KEY = "ccn"


def shift_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHIFT_INCIDENTS)


def distinct_shifts(df: DataFrame, *columns: str) -> DataFrame:
    """One row per complaint number with the given columns (equal ccn rows are copies)."""
    return df.select(KEY, *columns).distinct()


def report_year() -> Column:
    """Year of a report: the text of report_date before its first '-'."""
    return year_before("report_date", "-")


def period_label() -> Column:
    """Shift folded for grouping: trimmed of U+0000..U+0020, upper-cased; '' becomes NULL."""
    key = folded_key("shift")
    return F.when(key != "", key)


def day_period_counts(rows: DataFrame, k: int) -> DataFrame:
    """The k most frequent verbatim shift labels; NULL labels dropped."""
    labels = rows.where(F.col("shift").isNotNull()).select(F.col("shift").alias("period"))
    return top_k(count_by(labels, "period", "occurrences"), "occurrences", "period", k)


def top_day_periods(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent shift labels over all years, every row counted."""
    return day_period_counts(shift_incidents(spark, base_dir).select("shift"), k)


TOP_DAY_PERIODS_SQL = """
SELECT shift AS period, COUNT(*) AS occurrences FROM shift_incidents WHERE shift IS NOT NULL
GROUP BY 1 ORDER BY occurrences DESC, period LIMIT 5"""


def top_day_periods_in_year(spark: SparkSession, base_dir: str, year: int = 2016, k: int = 5) -> DataFrame:
    """The k most frequent shift labels among incidents reported in one year."""
    rows = shift_incidents(spark, base_dir).select("shift", "report_date").where(report_year() == year)
    return day_period_counts(rows, k)


TOP_DAY_PERIODS_IN_YEAR_SQL = f"""
SELECT shift AS period, COUNT(*) AS occurrences FROM shift_incidents
WHERE shift IS NOT NULL AND {q.year_before('report_date', '-')} = 2016
GROUP BY 1 ORDER BY occurrences DESC, period LIMIT 5"""


def dedupe_shift_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed without re-deliveries, stored as a table with one row per ccn.

    One shuffle: the distinct over whole rows (copies share their key); files
    are sorted by ccn so key lookups skip row groups.
    """
    path = fresh_dir(spark, "dedupe_shift_incidents")
    shift_incidents(spark, base_dir).distinct().sortWithinPartitions(KEY) \
        .write.parquet(path)
    return spark.read.parquet(path)


DEDUPE_SHIFT_INCIDENTS_SQL = f"SELECT * FROM {q.DISTINCT_SHIFTS}"

_PERIOD_SQL = f"NULLIF(upper({q.trim_control('shift')}), '')"


def period_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct incidents per report year and folded shift label."""
    rows = distinct_shifts(shift_incidents(spark, base_dir), "report_date", "shift")
    keyed = rows.select(report_year().alias("year"), period_label().alias("period")) \
                .where(F.col("year").isNotNull() & F.col("period").isNotNull())
    return count_by(keyed, ["year", "period"], "incidents")


PERIOD_COUNTS_BY_YEAR_SQL = f"""
SELECT year, period, COUNT(*) AS incidents FROM (
  SELECT {q.year_before('report_date', '-')} AS year, {_PERIOD_SQL} AS period FROM {q.DISTINCT_SHIFTS})
WHERE year IS NOT NULL AND period IS NOT NULL GROUP BY ALL"""


def clock_shift(hour: Column) -> Column:
    """Shift implied by a clock hour: DAY 7-14, EVENING 15-22, otherwise MIDNIGHT."""
    return F.when(hour.between(7, 14), "DAY").when(hour.between(15, 22), "EVENING").otherwise("MIDNIGHT")


def report_hour() -> Column:
    """The two hour digits after a leading yyyy-MM-dd date and 'T' or a space; NULL otherwise."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2})"
    return F.when(F.col("report_date").rlike(pattern), F.regexp_extract("report_date", pattern, 1).cast("int"))


def shift_label_vs_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded shift labels against the shift implied by the report clock time."""
    rows = distinct_shifts(shift_incidents(spark, base_dir), "report_date", "shift")
    keyed = rows.select(period_label().alias("label"), report_hour().alias("hour")) \
                .where(F.col("label").isNotNull() & F.col("hour").isNotNull())
    counts = count_by(keyed.select("label", clock_shift(F.col("hour")).alias("clock_shift")),
                      ["label", "clock_shift"], "incidents")
    return counts.withColumn("agrees", F.col("label") == F.col("clock_shift"))


SHIFT_LABEL_VS_CLOCK_SQL = f"""
SELECT label, clock_shift, COUNT(*) AS incidents, label = clock_shift AS agrees FROM (
  SELECT {_PERIOD_SQL} AS label,
    CASE WHEN h BETWEEN 7 AND 14 THEN 'DAY' WHEN h BETWEEN 15 AND 22 THEN 'EVENING' ELSE 'MIDNIGHT' END AS clock_shift
  FROM (SELECT shift, CASE WHEN regexp_matches(report_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}')
    THEN CAST(substr(report_date, 12, 2) AS INTEGER) END AS h FROM {q.DISTINCT_SHIFTS})
  WHERE h IS NOT NULL) WHERE label IS NOT NULL GROUP BY ALL"""


def method_share_by_offense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each method within every offense type's distinct incidents."""
    rows = distinct_shifts(shift_incidents(spark, base_dir), "offense", "method")
    return with_share_within(count_by(rows, ["offense", "method"], "incidents"), "incidents", "offense")


METHOD_SHARE_BY_OFFENSE_SQL = f"""
SELECT offense, method, COUNT(*) AS incidents, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY offense) AS share
FROM {q.DISTINCT_SHIFTS} GROUP BY 1, 2"""


def repeat_blocks(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k address blocks with the most distinct incidents, and how many wards each spans."""
    rows = distinct_shifts(shift_incidents(spark, base_dir), "block", "ward")
    counts = rows.groupBy("block").agg(F.count(F.lit(1)).alias("incidents"),
                                       F.count_distinct("ward").alias("wards"))
    return top_k(counts, "incidents", "block", k)


REPEAT_BLOCKS_SQL = f"""
SELECT block, COUNT(*) AS incidents, COUNT(DISTINCT ward) AS wards FROM {q.DISTINCT_SHIFTS}
GROUP BY 1 ORDER BY incidents DESC, block LIMIT 20"""


def ward_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct incidents per ward and report year, with the ward's share of the year."""
    rows = distinct_shifts(shift_incidents(spark, base_dir), "ward", "report_date") \
        .where(F.col("ward").isNotNull())
    keyed = rows.select("ward", report_year().alias("year")).where(F.col("year").isNotNull())
    return with_share_within(count_by(keyed, ["ward", "year"], "incidents"), "incidents", "year")


WARD_YEAR_COUNTS_SQL = f"""
SELECT ward, year, COUNT(*) AS incidents, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year) AS share FROM (
  SELECT ward, {q.year_before('report_date', '-')} AS year FROM {q.DISTINCT_SHIFTS} WHERE ward IS NOT NULL)
WHERE year IS NOT NULL GROUP BY 1, 2"""


def incident_duration_by_offense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per offense: incidents with a valid window, mean and longest duration in minutes."""
    rows = distinct_shifts(shift_incidents(spark, base_dir), "offense", "start_at", "end_at") \
        .where(F.col("start_at").isNotNull() & F.col("end_at").isNotNull() & (F.col("end_at") >= F.col("start_at")))
    micros = rows.select("offense", micros_between("start_at", "end_at").alias("us"))
    return micros.groupBy("offense").agg(
        F.count(F.lit(1)).alias("incidents"),
        (F.sum("us").cast("double") / F.count("us") / 60_000_000).alias("mean_minutes"),
        (F.max("us").cast("double") / 60_000_000).alias("max_minutes"))


INCIDENT_DURATION_BY_OFFENSE_SQL = f"""
SELECT offense, COUNT(*) AS incidents, CAST(SUM(us) AS DOUBLE) / COUNT(*) / 60000000 AS mean_minutes,
  CAST(MAX(us) AS DOUBLE) / 60000000 AS max_minutes FROM (
  SELECT offense, date_diff('microsecond', start_at, end_at) AS us FROM {q.DISTINCT_SHIFTS}
  WHERE start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at) GROUP BY 1"""


def linked_incident_groups(spark: SparkSession, base_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Series of incidents: same block, starts within ``gap_minutes``, linked transitively.

    Start times are cut into buckets one gap wide. Any two incidents in the
    same bucket of a block are linked; incidents in buckets two or more
    apart never are; adjacent buckets link exactly when the later bucket's
    first start is within the gap of the earlier bucket's last start. So a
    series is a run of linked adjacent buckets, found by a window over one
    row per (block, bucket) - a busy block adds buckets, bounded by its time
    span, never raw rows. Incidents then join back to their bucket's series.
    group_id is the smallest ccn of the series.
    """
    width = gap_minutes * 60_000_000
    rows = distinct_shifts(shift_incidents(spark, base_dir), "block", "start_at") \
        .where(F.col("start_at").isNotNull())
    t = epoch_micros("start_at")
    timed = rows.select(KEY, "block", t.alias("t")).withColumn("bucket", F.floor(F.col("t") / width))
    buckets = timed.groupBy("block", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.min(KEY).alias("min_ccn"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("block").orderBy("bucket")
    links_back = (F.lag("bucket").over(w) == F.col("bucket") - 1) & \
                 (F.col("first_t") - F.lag("last_t").over(w) <= width)
    starts = buckets.withColumn("_new", F.when(links_back, 0).otherwise(1))
    series = starts.withColumn("series", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sw = Window.partitionBy("block", "series")
    sized = series.select("block", "bucket",
                          F.min("min_ccn").over(sw).alias("group_id"),
                          F.sum("n").over(sw).alias("group_size")).where(F.col("group_size") >= 2)
    return timed.join(sized, ["block", "bucket"]).select(KEY, "group_id", "group_size")


def shift_offense_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct incidents per offense and report hour, to compare offense timing across shifts."""
    rows = distinct_shifts(shift_incidents(spark, base_dir), "offense", "report_date")
    keyed = rows.select("offense", report_hour().alias("hour")).where(F.col("hour").isNotNull())
    return count_by(keyed, ["offense", "hour"], "incidents")


SHIFT_OFFENSE_HOURS_SQL = f"""
SELECT offense, hour, COUNT(*) AS incidents FROM (
  SELECT offense, CASE WHEN regexp_matches(report_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}')
    THEN CAST(substr(report_date, 12, 2) AS INTEGER) END AS hour FROM {q.DISTINCT_SHIFTS})
WHERE hour IS NOT NULL GROUP BY 1, 2"""
