"""County incident reports: one row per delivered incident, some delivered twice.

Re-deliveries are identical rows, so "one row per incident" is a distinct
over the pruned columns each analysis needs: a hash aggregation that
combines copies map-side before the shuffle. City names arrive in mixed
case and padding; ``city_key`` folds them for matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parse import year_third_slash_part
from blotter.functions.text import folded_key, trim_control
from blotter.functions.timecols import micros_between
from blotter.operators.aggregates import count_by, with_share_within
from blotter.operators.ranking import top_k, top_k_per_group
from blotter.plans import sqltext as q
from blotter.session import fresh_dir
from blotter.tables import CITY_POPULATION, INCIDENT_REPORTS, read_table

KEY = "incident_id"


def incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INCIDENT_REPORTS)


def distinct_incidents(df: DataFrame, *columns: str) -> DataFrame:
    """One row per incident with the given columns (rows equal in incident_id are copies)."""
    return df.select(KEY, *columns).distinct()


def start_year():
    return year_third_slash_part("start_date")


def city_key(city: str = "city"):
    """City folded for matching: trimmed of U+0000..U+0020 and upper-cased; '' becomes NULL."""
    key = folded_key(city)
    return F.when(key != "", key)


def top_cities(spark: SparkSession, base_dir: str, years: tuple[int, int] = (2020, 2022), k: int = 5) -> DataFrame:
    """The k trimmed city names with the most incident rows starting in the year range."""
    rows = incidents(spark, base_dir).select("start_date", "city") \
        .where(start_year().between(*years) & F.col("city").isNotNull())
    counts = count_by(rows.select(trim_control("city").alias("city")), "city", "occurrences")
    return top_k(counts, "occurrences", "city", k)


TOP_CITIES_SQL = f"""
SELECT {q.trim_control('city')} AS city, COUNT(*) AS occurrences FROM incident_reports
WHERE city IS NOT NULL AND {q.year_third_slash_part('start_date')} BETWEEN 2020 AND 2022
GROUP BY 1 ORDER BY occurrences DESC, city LIMIT 5"""


def dedupe_incident_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed without re-deliveries, stored as a table with one row per incident_id.

    One shuffle: the distinct over whole rows (copies share their key); files
    are sorted by incident_id so key lookups skip row groups.
    """
    path = fresh_dir(spark, "dedupe_incident_reports")
    incidents(spark, base_dir).distinct().sortWithinPartitions(KEY) \
        .write.parquet(path)
    return spark.read.parquet(path)


DEDUPE_INCIDENT_REPORTS_SQL = f"SELECT * FROM {q.DISTINCT_INCIDENTS}"


def city_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct incidents per folded city name and start year."""
    rows = distinct_incidents(incidents(spark, base_dir), "start_date", "city")
    keyed = rows.select(city_key().alias("city_key"), start_year().alias("year")) \
                .where(F.col("city_key").isNotNull() & F.col("year").isNotNull())
    return count_by(keyed, ["city_key", "year"], "incidents")


_CITY_KEY_SQL = f"NULLIF(upper({q.trim_control('city')}), '')"

CITY_COUNTS_BY_YEAR_SQL = f"""
SELECT city_key, year, COUNT(*) AS incidents FROM (
  SELECT {_CITY_KEY_SQL} AS city_key, {q.year_third_slash_part('start_date')} AS year FROM {q.DISTINCT_INCIDENTS})
WHERE city_key IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""


def _population(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CITY_POPULATION).select(
        "city", "county", "population", F.upper("city").alias("_match"))


def city_incident_rate(spark: SparkSession, base_dir: str, years: tuple[int, int] = (2020, 2022)) -> DataFrame:
    """Incidents per 100,000 residents per known city for the year range.

    Incidents are counted per folded city name first, so the join meets one
    row per name, not one row per incident.
    """
    rows = distinct_incidents(incidents(spark, base_dir), "start_date", "city") \
        .where(start_year().between(*years))
    counts = count_by(rows.select(city_key().alias("_match")).where(F.col("_match").isNotNull()),
                      "_match", "incidents")
    joined = counts.join(_population(spark, base_dir), "_match")
    per_100k = F.when(F.col("population") > 0, F.col("incidents") * 100000.0 / F.col("population"))
    return joined.select("city", "population", "incidents", per_100k.alias("per_100k"))


CITY_INCIDENT_RATE_SQL = f"""
SELECT p.city, p.population, COUNT(*) AS incidents,
  CASE WHEN p.population > 0 THEN COUNT(*) * 100000.0 / p.population END AS per_100k
FROM {q.DISTINCT_INCIDENTS} i JOIN city_population p ON upper({q.trim_control('i.city')}) = upper(p.city)
WHERE {q.year_third_slash_part('i.start_date')} BETWEEN 2020 AND 2022 GROUP BY p.city, p.population"""


def unmatched_city_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw city values matching no known city, with their distinct incidents (NULL included)."""
    rows = distinct_incidents(incidents(spark, base_dir), "city")
    counts = count_by(rows, "city", "incidents")
    known = _population(spark, base_dir).select("_match")
    return counts.join(known, folded_key(counts["city"]) == known["_match"], "left_anti")


UNMATCHED_CITY_NAMES_SQL = f"""
SELECT city, COUNT(*) AS incidents FROM {q.DISTINCT_INCIDENTS} i
WHERE NOT EXISTS (SELECT 1 FROM city_population p WHERE upper(p.city) = upper({q.trim_control('i.city')}))
GROUP BY city"""


def top_cities_per_county(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For each county, the k folded city names with the most distinct incidents."""
    rows = distinct_incidents(incidents(spark, base_dir), "county", "city")
    keyed = rows.select("county", city_key().alias("city_key")).where(F.col("city_key").isNotNull())
    ranked = top_k_per_group(count_by(keyed, ["county", "city_key"], "incidents"),
                             "county", "incidents", "city_key", k)
    return ranked.select("county", F.col("rank").cast("int"), "city_key", "incidents")


TOP_CITIES_PER_COUNTY_SQL = f"""
SELECT county, CAST(rank AS INTEGER) AS rank, city_key, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY incidents DESC, city_key) AS rank FROM (
    SELECT county, {_CITY_KEY_SQL} AS city_key, COUNT(*) AS incidents FROM {q.DISTINCT_INCIDENTS}
    WHERE {_CITY_KEY_SQL} IS NOT NULL GROUP BY ALL)) WHERE rank <= 3"""


def class_share_by_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each crime class among every agency's distinct incidents."""
    rows = distinct_incidents(incidents(spark, base_dir), "agency", "crime_class")
    counts = count_by(rows, ["agency", "crime_class"], "incidents")
    return with_share_within(counts, "incidents", "agency")


CLASS_SHARE_BY_AGENCY_SQL = f"""
SELECT agency, crime_class, COUNT(*) AS incidents, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY agency) AS share
FROM {q.DISTINCT_INCIDENTS} GROUP BY 1, 2"""


def incident_victims_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per folded city name and start year: distinct incidents, total victims and mean victims per incident.

    The mean is over incidents with a recorded victim count.
    """
    rows = distinct_incidents(incidents(spark, base_dir), "start_date", "city", "victims")
    keyed = rows.select(city_key().alias("city_key"), start_year().alias("year"), "victims") \
                .where(F.col("city_key").isNotNull() & F.col("year").isNotNull())
    return keyed.groupBy("city_key", "year").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("victims").alias("victims"),
        (F.sum("victims") / F.count("victims")).alias("mean_victims"))


INCIDENT_VICTIMS_BY_CITY_SQL = f"""
SELECT city_key, year, COUNT(*) AS incidents, SUM(victims) AS victims, SUM(victims) / COUNT(victims) AS mean_victims
FROM (SELECT {_CITY_KEY_SQL} AS city_key, {q.year_third_slash_part('start_date')} AS year, victims
  FROM {q.DISTINCT_INCIDENTS}) WHERE city_key IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2"""


# Full start-date layouts read as clock times; two-digit years are ambiguous and not read.
START_LAYOUTS = ("MM/dd/yyyy hh:mm:ss a", "MM/dd/yyyy HH:mm", "MM/dd/yyyy")


def start_time():
    """start_date as a zone-free timestamp, from the first layout that reads it fully."""
    text = F.col("start_date")
    full = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}( |$)"), text)
    read = F.coalesce(*[F.try_to_timestamp(F.concat(full, F.lit(" +0000")), F.lit(f"{layout} Z")) for layout in START_LAYOUTS])
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(read))


def agency_response_lag(spark: SparkSession, base_dir: str, late_hours: int = 24 * 30) -> DataFrame:
    """Per agency: distinct incidents with a readable start, mean and longest delivery delay in hours, share late.

    The delay is ingested_at minus the start time on the wall clock.
    """
    rows = distinct_incidents(incidents(spark, base_dir), "agency", "start_date", "ingested_at") \
        .select("agency", start_time().alias("start_at"), "ingested_at").where(F.col("start_at").isNotNull())
    lag = rows.select("agency", micros_between("start_at", "ingested_at").alias("us"))
    hour = 3_600_000_000
    return lag.groupBy("agency").agg(
        F.count(F.lit(1)).alias("incidents"),
        (F.sum("us").cast("double") / F.count("us") / hour).alias("mean_delay_hours"),
        (F.max("us").cast("double") / hour).alias("max_delay_hours"),
        (F.count(F.when(F.col("us") > late_hours * hour, 1)) / F.count(F.lit(1))).alias("late_share"))


AGENCY_RESPONSE_LAG_SQL = f"""
SELECT agency, COUNT(*) AS incidents, CAST(SUM(us) AS DOUBLE) / COUNT(*) / 3600000000 AS mean_delay_hours,
  CAST(MAX(us) AS DOUBLE) / 3600000000 AS max_delay_hours,
  COUNT(*) FILTER (WHERE us > 720 * 3600000000) / COUNT(*) AS late_share
FROM (SELECT agency, date_diff('microsecond', s, ingested_at) AS us FROM (
  SELECT agency, ingested_at, CASE WHEN regexp_matches(start_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}( |$)') THEN
    coalesce(try_strptime(start_date, '%m/%d/%Y %I:%M:%S %p'), try_strptime(start_date, '%m/%d/%Y %H:%M'),
             try_strptime(start_date, '%m/%d/%Y')) END AS s
  FROM {q.DISTINCT_INCIDENTS}) WHERE s IS NOT NULL) GROUP BY 1"""
