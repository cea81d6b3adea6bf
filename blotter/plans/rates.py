"""Published yearly crime rates per area.

The rates feed publishes, per area and year, a total crime rate and its
violent and property parts, all as text, and republishes revised figures
later. These jobs parse it, keep the latest release per area-year and derive
yearly means, trends, moving averages, rankings and gap-filled series.

Per-area windows here run over one row per area and year, so a window
partition holds at most the number of published years, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parse import exact, parse_decimal, parse_int
from blotter.operators.aggregates import mean_by, sum_count_by, with_share
from blotter.operators.ranking import sort_by_key, top_k_per_group
from blotter.operators.versions import first_per_key, newest_first, nulls_last
from blotter.plans import sqltext as q
from blotter.session import fresh_dir, job_dir
from blotter.tables import AREA_RATES, read_table

RATE_COLUMNS = ("crime_rate", "violent_rate", "property_rate")


# ---------------------------------------------------------------- parsing

def parse_rates(df: DataFrame) -> DataFrame:
    """Typed view of the raw feed: year (NULL if unreadable), area verbatim, parsed rates."""
    return df.select(
        parse_int("year_text").alias("year"),
        F.col("area"),
        *[parse_decimal(c).alias(c) for c in RATE_COLUMNS],
        F.col("released_on"),
        F.col("year_text"),
    )


def typed_rates(df: DataFrame) -> DataFrame:
    """Rows with a readable year, repeats kept: year, area, three rates, released_on."""
    return parse_rates(df).where(F.col("year").isNotNull()).drop("year_text")


def latest_rates(df: DataFrame) -> DataFrame:
    """One row per (area, year): the latest release.

    Equal release times are settled by the smallest year text, then the
    smallest crime rate with NULLs last, then the remaining values.
    """
    parsed = parse_rates(df).where(F.col("year").isNotNull())
    best = first_per_key(parsed, ["area", "year"],
                         [newest_first("released_on"), F.col("year_text"), *nulls_last("crime_rate")])
    return best.select("area", "year", *RATE_COLUMNS, "released_on")


def is_total_area(area: str = "area"):
    """Areas that are totals: the name, without trailing white space, ends in 'Total'."""
    return F.regexp_replace(F.col(area), r"\s+$", "").endswith("Total")


# ---------------------------------------------------------------- analyses over the raw rows

def yearly_mean(df: DataFrame, years: tuple[int, int] = (2017, 2021)) -> DataFrame:
    """Mean crime rate per year over every parsed row in the year range."""
    lo, hi = years
    rows = (df.select(parse_int("year_text").alias("year"), parse_decimal("crime_rate").alias("rate"))
              .where(F.col("year").between(lo, hi) & F.col("rate").isNotNull()))
    return sort_by_key(mean_by(rows, "year", "rate", "mean_rate"), "year")


def yearly_mean_rate(spark: SparkSession, base_dir: str, years: tuple[int, int] = (2017, 2021)) -> DataFrame:
    """Mean published crime rate per year (default 2017-2021), every row counted."""
    return yearly_mean(read_table(spark, base_dir, AREA_RATES), years)


YEARLY_MEAN_RATE_SQL = f"""
SELECT year, {q.exact_mean('rate')} AS mean_rate FROM (
  SELECT {q.parse_int('year_text')} AS year, {q.parse_decimal('crime_rate')} AS rate FROM area_rates)
WHERE year BETWEEN 2017 AND 2021 AND rate IS NOT NULL
GROUP BY year ORDER BY year"""


def yearly_rate_sum_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum and count of parsed crime rates per year, all years: the mean's partial figures."""
    df = read_table(spark, base_dir, AREA_RATES)
    rows = (df.select(parse_int("year_text").alias("year"), parse_decimal("crime_rate").alias("rate"))
              .where(F.col("year").isNotNull() & F.col("rate").isNotNull()))
    return sum_count_by(rows, "year", "rate", "rate_sum", "rate_count")


YEARLY_RATE_SUM_COUNT_SQL = f"""
SELECT year, {q.exact_sum('rate')} AS rate_sum, COUNT(rate) AS rate_count FROM (
  SELECT {q.parse_int('year_text')} AS year, {q.parse_decimal('crime_rate')} AS rate FROM area_rates)
WHERE year IS NOT NULL AND rate IS NOT NULL GROUP BY year"""


def yearly_rate_shares(spark: SparkSession, base_dir: str, years: tuple[int, int] = (2017, 2021)) -> DataFrame:
    """Pie-chart table: each year's mean rate and its share of the sum of the means."""
    means = yearly_mean_rate(spark, base_dir, years)
    return sort_by_key(with_share(means, "mean_rate"), "year")


YEARLY_RATE_SHARES_SQL = f"""
WITH m AS ({YEARLY_MEAN_RATE_SQL})
SELECT year, mean_rate, CASE WHEN (SELECT SUM(mean_rate) FROM m) = 0 THEN NULL
  ELSE mean_rate / (SELECT SUM(mean_rate) FROM m) END AS share FROM m ORDER BY year"""


def typed_area_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rate rows; rows whose year cannot be read go to a quarantine table."""
    df = read_table(spark, base_dir, AREA_RATES)
    quarantine = parse_rates(df).where(F.col("year").isNull()).select(
        "year_text", "area", F.lit("bad_year").alias("reason"), "released_on")
    quarantine.write.mode("overwrite").parquet(job_dir(spark, "typed_area_rates", base_dir) + "/quarantine")
    return typed_rates(df)


TYPED_AREA_RATES_SQL = f"""
SELECT * FROM (SELECT {q.parse_int('year_text')} AS year, area,
  {q.parse_decimal('crime_rate')} AS crime_rate, {q.parse_decimal('violent_rate')} AS violent_rate,
  {q.parse_decimal('property_rate')} AS property_rate, released_on FROM area_rates) WHERE year IS NOT NULL"""


def latest_area_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest release per area and year, stored as a table keyed by area and year."""
    path = fresh_dir(spark, "latest_area_rates")
    latest_rates(read_table(spark, base_dir, AREA_RATES)) \
        .repartition("area", "year").write.parquet(path)
    return spark.read.parquet(path)


LATEST_SQL = f"""(SELECT area, year, crime_rate, violent_rate, property_rate, released_on FROM (
  SELECT *, row_number() OVER (PARTITION BY area, year ORDER BY released_on DESC, year_text ASC,
    crime_rate ASC NULLS LAST, violent_rate ASC NULLS FIRST, property_rate ASC NULLS FIRST) AS _rn
  FROM (SELECT {q.parse_int('year_text')} AS year, year_text, area,
    {q.parse_decimal('crime_rate')} AS crime_rate, {q.parse_decimal('violent_rate')} AS violent_rate,
    {q.parse_decimal('property_rate')} AS property_rate, released_on FROM area_rates)
  WHERE year IS NOT NULL) WHERE _rn = 1)"""

LATEST_AREA_RATES_SQL = f"SELECT * FROM {LATEST_SQL}"


# ---------------------------------------------------------------- analyses over the latest releases

def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_rates(read_table(spark, base_dir, AREA_RATES))


def yearly_mean_rate_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rate per year over areas: latest release per area-year, total rows left out."""
    rows = _latest(spark, base_dir).where(F.col("crime_rate").isNotNull() & ~is_total_area())
    out = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("areas"),
        (F.sum(exact("crime_rate")).cast("double") / F.count("crime_rate")).alias("mean_rate"))
    return sort_by_key(out, "year")


YEARLY_MEAN_RATE_LATEST_SQL = f"""
SELECT year, COUNT(*) AS areas, {q.exact_mean('crime_rate')} AS mean_rate FROM {LATEST_SQL}
WHERE crime_rate IS NOT NULL AND NOT suffix(regexp_replace(area, '\\s+$', ''), 'Total')
GROUP BY year ORDER BY year"""


def rate_component_check(spark: SparkSession, base_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Rows whose total rate differs from violent + property by more than the tolerance."""
    typed = typed_rates(read_table(spark, base_dir, AREA_RATES))
    checked = typed.where(F.col("crime_rate").isNotNull() & F.col("violent_rate").isNotNull()
                          & F.col("property_rate").isNotNull())
    parts = F.col("violent_rate") + F.col("property_rate")
    return (checked.select("area", "year", "released_on", "crime_rate", parts.alias("parts_sum"),
                           (F.col("crime_rate") - parts).alias("difference"))
                   .where(F.abs(F.col("difference")) > tolerance))


RATE_COMPONENT_CHECK_SQL = f"""
SELECT area, year, released_on, crime_rate, violent_rate + property_rate AS parts_sum,
  crime_rate - (violent_rate + property_rate) AS difference FROM ({TYPED_AREA_RATES_SQL})
WHERE crime_rate IS NOT NULL AND violent_rate IS NOT NULL AND property_rate IS NOT NULL
  AND abs(crime_rate - (violent_rate + property_rate)) > 0.05"""


def rate_trend_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change of each area's latest rate, in percent."""
    rows = _latest(spark, base_dir).where(F.col("crime_rate").isNotNull()).select("area", "year", "crime_rate")
    w = Window.partitionBy("area").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rate = F.when(prev_year == F.col("year") - 1, F.lag("crime_rate").over(w))
    out = rows.withColumn("previous_rate", prev_rate)
    change = F.try_divide(F.col("crime_rate") - F.col("previous_rate"), F.col("previous_rate")) * 100
    return out.withColumn("change_pct", F.when(F.col("previous_rate") != 0, change))


RATE_TREND_BY_AREA_SQL = f"""
SELECT c.area, c.year, c.crime_rate, p.crime_rate AS previous_rate,
  CASE WHEN p.crime_rate <> 0 THEN (c.crime_rate - p.crime_rate) / p.crime_rate * 100 END AS change_pct
FROM {LATEST_SQL} c LEFT JOIN {LATEST_SQL} p
  ON p.area = c.area AND p.year = c.year - 1 AND p.crime_rate IS NOT NULL
WHERE c.crime_rate IS NOT NULL"""


def rolling_three_year_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the latest rates over calendar years year-2 .. year, per area."""
    rows = _latest(spark, base_dir).where(F.col("crime_rate").isNotNull())
    w = Window.partitionBy("area").orderBy("year").rangeBetween(-2, 0)
    return rows.select(
        "area", "year",
        F.count("crime_rate").over(w).cast("int").alias("years_used"),
        (F.sum(exact("crime_rate")).over(w).cast("double") / F.count("crime_rate").over(w)).alias("rolling_rate"))


ROLLING_THREE_YEAR_RATE_SQL = f"""
SELECT c.area, c.year, CAST(COUNT(*) AS INTEGER) AS years_used, {q.exact_mean('p.crime_rate')} AS rolling_rate
FROM {LATEST_SQL} c JOIN {LATEST_SQL} p ON p.area = c.area AND p.year BETWEEN c.year - 2 AND c.year
WHERE c.crime_rate IS NOT NULL AND p.crime_rate IS NOT NULL GROUP BY c.area, c.year"""


def area_rank_by_year(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each year, the k areas with the highest latest rate, ties by area."""
    rows = _latest(spark, base_dir).where(F.col("crime_rate").isNotNull())
    ranked = top_k_per_group(rows, "year", "crime_rate", "area", k)
    return ranked.select("year", F.col("rank").cast("int"), "area", "crime_rate")


AREA_RANK_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, area, crime_rate FROM (
  SELECT year, area, crime_rate, row_number() OVER (PARTITION BY year ORDER BY crime_rate DESC, area) AS rank
  FROM {LATEST_SQL} WHERE crime_rate IS NOT NULL) WHERE rank <= 10"""


def violent_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of violent crime in the summed violent and property rates of each year."""
    rows = _latest(spark, base_dir).where(F.col("violent_rate").isNotNull() & F.col("property_rate").isNotNull())
    sums = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum(exact("violent_rate")).cast("double").alias("_v"),
        F.sum(exact("violent_rate") + exact("property_rate")).cast("double").alias("_t"))
    return sums.select("year", "areas", F.try_divide(F.col("_v"), F.col("_t")).alias("violent_share"))


VIOLENT_SHARE_BY_YEAR_SQL = f"""
SELECT year, COUNT(*) AS areas,
  CASE WHEN {q.exact_sum('violent_rate')} + {q.exact_sum('property_rate')} = 0 THEN NULL ELSE
  {q.exact_sum('violent_rate')} / CAST(SUM(CAST(violent_rate AS DECIMAL(38,12)) + CAST(property_rate AS DECIMAL(38,12))) AS DOUBLE)
  END AS violent_share
FROM {LATEST_SQL} WHERE violent_rate IS NOT NULL AND property_rate IS NOT NULL GROUP BY year"""


def fill_missing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete yearly series per area, interpolating gaps between known years linearly."""
    known = _latest(spark, base_dir).where(F.col("crime_rate").isNotNull()).select("area", "year", "crime_rate")
    w = Window.partitionBy("area").orderBy("year")
    spans = known.select(
        "area", F.col("year").alias("y0"), F.col("crime_rate").alias("r0"),
        F.lead("year").over(w).alias("y1"), F.lead("crime_rate").over(w).alias("r1"))
    years = F.sequence(F.col("y0"), F.coalesce(F.col("y1") - 1, F.col("y0")))
    filled = spans.select("*", F.explode(years).alias("year"))
    is_known = F.col("year") == F.col("y0")
    rate = F.when(is_known, F.col("r0")).otherwise(
        F.col("r0") + (F.col("r1") - F.col("r0")) * (F.col("year") - F.col("y0")) / (F.col("y1") - F.col("y0")))
    return filled.select("area", "year", rate.alias("crime_rate"), (~is_known).alias("filled"))


FILL_MISSING_RATES_SQL = f"""
WITH k AS (SELECT area, year, crime_rate FROM {LATEST_SQL} WHERE crime_rate IS NOT NULL),
s AS (SELECT area, year AS y0, crime_rate AS r0,
  lead(year) OVER (PARTITION BY area ORDER BY year) AS y1,
  lead(crime_rate) OVER (PARTITION BY area ORDER BY year) AS r1 FROM k)
SELECT area, y AS year, CASE WHEN y = y0 THEN r0 ELSE r0 + (r1 - r0) * (y - y0) / (y1 - y0) END AS crime_rate,
  y <> y0 AS filled
FROM s, LATERAL (SELECT unnest(range(y0, coalesce(y1, y0 + 1))) AS y)"""


def rate_forecast_next_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast each area's rate for the year after its last published year.

    A least-squares line through the area's latest yearly rates, computed
    from per-area sums (one aggregation, no per-area model objects); an area
    with a single known year forecasts its last value.
    """
    rows = _latest(spark, base_dir).where(F.col("crime_rate").isNotNull())
    x = F.col("year").cast("double")
    y = F.col("crime_rate")
    stats = rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.max("year").alias("last_year"),
        F.max_by("crime_rate", "year").alias("last_rate"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    nxt = (F.col("last_year") + 1).cast("int")
    forecast = F.when(F.col("n") == 1, F.col("last_rate")).otherwise(intercept + slope * nxt)
    return stats.select("area", F.col("n").alias("years_used"), "last_year", "last_rate",
                        nxt.alias("forecast_year"), slope.alias("slope"), forecast.alias("forecast_rate"))
