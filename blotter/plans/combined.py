"""The three incident feeds in one table with common columns, and comparisons across feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.classify import classify
from blotter.functions.parse import strict_date
from blotter.plans import incidents, offences, shifts
from blotter.plans import sqltext as q
from blotter.session import checkpointed, fresh_dir

SOURCES = ("offences", "places", "periods")


def _common(rows: DataFrame, source: str, key: str, date: str, text: str, place: Column) -> DataFrame:
    """A feed's rows in the common columns; an unreadable date or unknown position becomes NULL."""
    unknown = (F.col("lat") == 0) & (F.col("lon") == 0)
    day = strict_date(F.regexp_extract(date, "^[^ T]*", 0))
    return rows.select(F.lit(source).alias("source"), F.col(key).cast("bigint").alias("incident_id"), day.alias("day"),
                       classify(text).alias("category"), place.alias("place"),
                       *[F.when(unknown, None).otherwise(F.col(c)).alias(c) for c in ("lat", "lon")])


def combined(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current offence report, county incident and shift incident: source, incident_id, day, category, place, lat, lon."""
    reports = offences.current(offences.reports(spark, base_dir), ["date_reported", "description", "area_name", "lat", "lon"])
    county = incidents.distinct_incidents(incidents.incidents(spark, base_dir), "start_date", "crime_class", "city", "lat", "lon")
    city = shifts.distinct_shifts(shifts.shift_incidents(spark, base_dir), "report_date", "offense", "district", "lat", "lon")
    return reduce(DataFrame.unionByName, [
        _common(reports, "offences", offences.KEY, "date_reported", "description", F.col("area_name")),
        _common(county, "places", incidents.KEY, "start_date", "crime_class", incidents.city_key()),
        _common(city, "periods", shifts.KEY, "report_date", "offense", F.col("district"))])


def unified_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combined table, stored with one folder per source, so that readers of one feed skip the others."""
    path = fresh_dir(spark, "unified_incidents")
    rows = combined(spark, base_dir)
    rows.write.partitionBy("source").parquet(path)
    return spark.read.parquet(path).select(rows.columns)


_DAY_SQL = """CASE WHEN regexp_matches({h}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN CAST(try_strptime({h}, '%Y/%m/%d') AS DATE)
  WHEN regexp_matches({h}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({h}, '%Y-%m-%d') AS DATE)
  WHEN regexp_matches({h}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({h}, '%m/%d/%Y') AS DATE) END"""


def _common_sql(source: str, key: str, date: str, text: str, place: str, table: str) -> str:
    position = ", ".join(f"CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE {c} END AS {c}" for c in ("lat", "lon"))
    return f"""SELECT '{source}' AS source, {key} AS incident_id, {_DAY_SQL.format(h=f"regexp_extract({date}, '^[^ T]*')")} AS day,
  {q.classify(text)} AS category, {place} AS place, {position} FROM {table}"""


UNIFIED_INCIDENTS_SQL = "\nUNION ALL\n".join([
    _common_sql("offences", "report_id", "date_reported", "description", "area_name", q.CURRENT_OFFENCES),
    _common_sql("places", "incident_id", "start_date", "crime_class", f"NULLIF(upper({q.trim_control('city')}), '')",
                q.DISTINCT_INCIDENTS),
    _common_sql("periods", "ccn", "report_date", "offense", "district", q.DISTINCT_SHIFTS)])


def category_mix(rows: DataFrame) -> DataFrame:
    """Incidents per year and category over all sources, and each source's share of its year.

    A share is 0 where the source has incidents in the year but none in the
    category, and NULL where it has none in the year.
    """
    dated = rows.where(F.col("day").isNotNull() & F.col("category").isNotNull())
    by_source = [F.count_if(F.col("source") == s).alias(s) for s in SOURCES]
    counts = checkpointed(dated.groupBy(F.year("day").alias("year"), "category").agg(*by_source), "category-mix")
    totals = counts.groupBy("year").agg(*[F.sum(s).alias(f"all_{s}") for s in SOURCES])
    shares = [F.try_divide(F.col(s).cast("double"), F.col(f"all_{s}").cast("double")).alias(f"{s}_share") for s in SOURCES]
    return counts.join(totals, "year").select("year", "category", sum(map(F.col, SOURCES[1:]), F.col(SOURCES[0])).alias("incidents"), *shares)


def feed_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offence mix of the three feeds side by side, year by year."""
    return category_mix(combined(spark, base_dir).select("source", "day", "category"))


FEED_CATEGORY_MIX_SQL = f"""
WITH u AS (SELECT CAST(year(day) AS INTEGER) AS year, category, source FROM ({UNIFIED_INCIDENTS_SQL})
  WHERE day IS NOT NULL AND category IS NOT NULL),
t AS (SELECT year, source, COUNT(*) AS total FROM u GROUP BY ALL)
SELECT year, category, COUNT(*) AS incidents,
  {", ".join(f"COUNT(*) FILTER (source = '{s}') / (SELECT total FROM t WHERE t.year = u.year AND t.source = '{s}') AS {s}_share"
             for s in SOURCES)}
FROM u GROUP BY year, category"""
