"""Offence reports: versioned reports with free-text descriptions.

Each report is delivered in versions (revisions carry a later
``updated_at``; exact re-deliveries repeat a version). Most analyses count
*current* reports: the latest version of each report. The latest version is
chosen by an aggregation with a map-side phase (see
``blotter.operators.versions``), and every analysis first prunes the
columns it needs, so the shuffle that picks versions carries only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.classify import DEFAULT_RULES, Rules, classify, is_unclassified
from blotter.functions.parse import valid_slash_date, year_before
from blotter.functions.text import normalize_description
from blotter.operators.aggregates import count_by, with_share, with_share_within
from blotter.operators.ranking import top_k, top_k_per_group
from blotter.operators.versions import latest_per_key
from blotter.plans import sqltext as q
from blotter.session import fresh_dir
from blotter.tables import OFFENCE_REPORTS, read_table

KEY = "report_id"
UPDATED = "updated_at"


def reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, OFFENCE_REPORTS)


def current(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every report, with only ``columns`` (default: all).

    Rows equal in report_id and updated_at are identical, so choosing on the
    pruned columns gives the same rows as choosing on whole rows.
    """
    if columns is not None:
        keep = [KEY, UPDATED] + [c for c in columns if c not in (KEY, UPDATED)]
        df = df.select(*keep)
    return latest_per_key(df, KEY, UPDATED)


def category(rules: Rules = DEFAULT_RULES) -> Column:
    return classify("description", rules).alias("category")


def report_year() -> Column:
    """Year of a report: the text of date_reported before its first '/'."""
    return year_before("date_reported", "/")


def category_counts(rows: DataFrame, years: tuple[int, int] | None, rules: Rules = DEFAULT_RULES,
                    name: str = "occurrences") -> DataFrame:
    """Rows per category, optionally for report years in an inclusive range."""
    kept = rows.where(F.col("description").isNotNull())
    if years is not None:
        kept = kept.where(report_year().between(*years))
    return count_by(kept.select(category(rules)), "category", name)


# ---------------------------------------------------------------- classification and top categories

def classify_offences(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every report row with the category its description falls in."""
    return reports(spark, base_dir).select(KEY, UPDATED, "description", category(rules))


CLASSIFY_OFFENCES_SQL = f"""
SELECT report_id, updated_at, description, {q.classify('description')} AS category FROM offence_reports"""


def top_offence_categories(spark: SparkSession, base_dir: str, years: tuple[int, int] = (2017, 2022),
                           k: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The k most frequent categories among rows dated in the year range, every row counted."""
    rows = reports(spark, base_dir).select("description", "date_reported")
    return top_k(category_counts(rows, years, rules), "occurrences", "category", k)


def _top_categories_sql(source: str) -> str:
    return f"""
SELECT category, COUNT(*) AS occurrences FROM (
  SELECT {q.classify('description')} AS category, {q.year_before('date_reported', '/')} AS year FROM {source}
  WHERE description IS NOT NULL) WHERE year BETWEEN 2017 AND 2022
GROUP BY category ORDER BY occurrences DESC, category LIMIT 5"""


TOP_OFFENCE_CATEGORIES_SQL = _top_categories_sql("offence_reports")


def top_offence_categories_current(spark: SparkSession, base_dir: str, years: tuple[int, int] = (2017, 2022),
                                   k: int = 5) -> DataFrame:
    """The k most frequent categories in the year range, each report counted once (latest version)."""
    rows = current(reports(spark, base_dir), ["description", "date_reported"])
    return top_k(category_counts(rows, years), "occurrences", "category", k)


TOP_OFFENCE_CATEGORIES_CURRENT_SQL = _top_categories_sql(q.CURRENT_OFFENCES)


def current_offence_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current report table: one row per report, its latest version, stored keyed by report_id."""
    path = fresh_dir(spark, "current_offence_reports")
    current(reports(spark, base_dir)).repartition(KEY).sortWithinPartitions(KEY) \
        .write.parquet(path)
    return spark.read.parquet(path)


CURRENT_OFFENCE_REPORTS_SQL = f"SELECT * FROM {q.CURRENT_OFFENCES}"


def offence_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and share of reports per category, all years, no cut."""
    rows = current(reports(spark, base_dir), ["description"])
    return with_share(category_counts(rows, None, name="reports"), "reports")


OFFENCE_CATEGORY_COUNTS_SQL = f"""
SELECT category, COUNT(*) AS reports, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM (
  SELECT {q.classify('description')} AS category FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL)
GROUP BY category"""


def weapon_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per category and weapon; a missing weapon is its own group."""
    rows = current(reports(spark, base_dir), ["description", "weapon"]).where(F.col("description").isNotNull())
    return count_by(rows.select(category(), "weapon"), ["category", "weapon"], "reports")


WEAPON_BY_CATEGORY_SQL = f"""
SELECT {q.classify('description')} AS category, weapon, COUNT(*) AS reports FROM {q.CURRENT_OFFENCES}
WHERE description IS NOT NULL GROUP BY ALL"""


def unclassified_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased descriptions no rule matches, with their reports and raw variants."""
    rows = current(reports(spark, base_dir), ["description"]) \
        .where(F.col("description").isNotNull() & is_unclassified("description"))
    return rows.groupBy(F.lower("description").alias("description_lower")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("description").alias("variants"))


UNCLASSIFIED_DESCRIPTIONS_SQL = f"""
SELECT lower(description) AS description_lower, COUNT(*) AS reports, COUNT(DISTINCT description) AS variants
FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL AND {q.no_keyword('description')} GROUP BY 1"""


def category_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per report year and category, all years."""
    rows = current(reports(spark, base_dir), ["description", "date_reported"])
    kept = rows.select(report_year().alias("year"), category(), "description") \
               .where(F.col("year").isNotNull() & F.col("description").isNotNull())
    return count_by(kept, ["year", "category"], "reports")


CATEGORY_COUNTS_BY_YEAR_SQL = f"""
SELECT year, category, COUNT(*) AS reports FROM (
  SELECT {q.year_before('date_reported', '/')} AS year, {q.classify('description')} AS category
  FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL) WHERE year IS NOT NULL GROUP BY ALL"""


def top_categories_per_area(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For each area, the k categories with the most current reports."""
    rows = current(reports(spark, base_dir), ["description", "area_name"]).where(F.col("description").isNotNull())
    counts = count_by(rows.select("area_name", category()), ["area_name", "category"], "reports")
    ranked = top_k_per_group(counts, "area_name", "reports", "category", k)
    return ranked.select("area_name", F.col("rank").cast("int"), "category", "reports")


TOP_CATEGORIES_PER_AREA_SQL = f"""
SELECT area_name, CAST(rank AS INTEGER) AS rank, category, reports FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY reports DESC, category) AS rank FROM (
    SELECT area_name, {q.classify('description')} AS category, COUNT(*) AS reports FROM {q.CURRENT_OFFENCES}
    WHERE description IS NOT NULL GROUP BY ALL)) WHERE rank <= 3"""


# ---------------------------------------------------------------- time and place

def monthly_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per calendar month of occurrence and category."""
    rows = current(reports(spark, base_dir), ["description", "occurred_at"]) \
        .where(F.col("description").isNotNull() & F.col("occurred_at").isNotNull())
    month = F.trunc(F.to_date("occurred_at"), "month").alias("month")
    return count_by(rows.select(month, category()), ["month", "category"], "reports")


MONTHLY_CATEGORY_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month, {q.classify('description')} AS category,
  COUNT(*) AS reports FROM {q.CURRENT_OFFENCES}
WHERE description IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL"""


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of current reports by hour of occurrence."""
    rows = current(reports(spark, base_dir), ["occurred_at"]).where(F.col("occurred_at").isNotNull())
    counts = count_by(rows.select(F.hour("occurred_at").alias("hour")), "hour", "reports")
    return with_share(counts, "reports")


HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT CAST(hour(occurred_at) AS INTEGER) AS hour, COUNT(*) AS reports, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {q.CURRENT_OFFENCES} WHERE occurred_at IS NOT NULL GROUP BY 1"""


def grid_hotspots(spark: SparkSession, base_dir: str, k: int = 20, cells_per_degree: int = 100) -> DataFrame:
    """The k map cells (1/100 degree) with the most current reports of known position."""
    rows = current(reports(spark, base_dir), ["lat", "lon"]) \
        .where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    cells = rows.select(F.floor(F.col("lat") * cells_per_degree).cast("int").alias("lat_cell"),
                        F.floor(F.col("lon") * cells_per_degree).cast("int").alias("lon_cell"))
    return top_k(count_by(cells, ["lat_cell", "lon_cell"], "reports"), "reports", ["lat_cell", "lon_cell"], k)


GRID_HOTSPOTS_SQL = f"""
SELECT CAST(floor(lat * 100) AS INTEGER) AS lat_cell, CAST(floor(lon * 100) AS INTEGER) AS lon_cell,
  COUNT(*) AS reports FROM {q.CURRENT_OFFENCES} WHERE NOT (lat = 0 AND lon = 0)
GROUP BY ALL ORDER BY reports DESC, lat_cell, lon_cell LIMIT 20"""


def open_share_by_area(spark: SparkSession, base_dir: str, open_status: str = "IC") -> DataFrame:
    """Per area: current reports, those still under investigation, and their share."""
    rows = current(reports(spark, base_dir), ["area_name", "status"])
    out = rows.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("status") == open_status, 1)).alias("open_reports"))
    return out.withColumn("open_share", F.col("open_reports") / F.col("reports"))


OPEN_SHARE_BY_AREA_SQL = f"""
SELECT area_name, COUNT(*) AS reports, COUNT(*) FILTER (WHERE status = 'IC') AS open_reports,
  COUNT(*) FILTER (WHERE status = 'IC') / COUNT(*) AS open_share FROM {q.CURRENT_OFFENCES} GROUP BY 1"""


def area_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per area and occurrence year, with the change from the previous year."""
    rows = current(reports(spark, base_dir), ["area_name", "occurred_at"]).where(F.col("occurred_at").isNotNull())
    counts = count_by(rows.select("area_name", F.year("occurred_at").alias("year")), ["area_name", "year"], "reports")
    w = Window.partitionBy("area_name").orderBy("year")
    change = F.when(F.lag("year").over(w) == F.col("year") - 1, F.col("reports") - F.lag("reports").over(w))
    return counts.withColumn("change", change)


AREA_YEAR_COUNTS_SQL = f"""
WITH c AS (SELECT area_name, CAST(year(occurred_at) AS INTEGER) AS year, COUNT(*) AS reports
  FROM {q.CURRENT_OFFENCES} WHERE occurred_at IS NOT NULL GROUP BY ALL)
SELECT c.area_name, c.year, c.reports, c.reports - p.reports AS change
FROM c LEFT JOIN c p ON p.area_name = c.area_name AND p.year = c.year - 1"""


def area_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows per area over the raw feed, distinct reports, and share of all rows."""
    rows = reports(spark, base_dir).select("area_name", KEY)
    out = rows.groupBy("area_name").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct(KEY).alias("distinct_reports"))
    return with_share(out, "rows")


AREA_ROW_COUNTS_SQL = """
SELECT area_name, COUNT(*) AS rows, COUNT(DISTINCT report_id) AS distinct_reports,
  COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM offence_reports GROUP BY 1"""


def reporting_delay_by_category(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Days from occurrence to report per category: mean, maximum and share reported late."""
    rows = current(reports(spark, base_dir), ["description", "occurred_at", "date_reported"]) \
        .where(F.col("description").isNotNull() & F.col("occurred_at").isNotNull())
    delay = F.datediff(valid_slash_date("date_reported"), F.to_date("occurred_at"))
    kept = rows.select(category(), delay.alias("delay")).where(F.col("delay").isNotNull())
    return kept.groupBy("category").agg(
        F.count(F.lit(1)).alias("reports"),
        (F.sum("delay").cast("double") / F.count("delay")).alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
        (F.count(F.when(F.col("delay") > late_days, 1)) / F.count(F.lit(1))).alias("late_share"))


REPORTING_DELAY_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS reports, SUM(delay) / COUNT(*) AS mean_delay_days,
  CAST(MAX(delay) AS INTEGER) AS max_delay_days, COUNT(*) FILTER (WHERE delay > 30) / COUNT(*) AS late_share
FROM (SELECT {q.classify('description')} AS category,
  CAST(try_strptime(substr(date_reported, 1, 10), '%Y/%m/%d') AS DATE) - CAST(occurred_at AS DATE) AS delay
  FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL AND occurred_at IS NOT NULL
  AND regexp_matches(substr(date_reported, 1, 10), '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$'))
WHERE delay IS NOT NULL GROUP BY 1"""


def age_band(age: str = "victim_age") -> Column:
    a = F.col(age)
    return (F.when(a.isNull() | (a <= 0), "unknown").when(a <= 17, "1-17").when(a <= 29, "18-29")
             .when(a <= 44, "30-44").when(a <= 64, "45-64").otherwise("65+"))


def victim_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per category and victim age band."""
    rows = current(reports(spark, base_dir), ["description", "victim_age"]).where(F.col("description").isNotNull())
    return count_by(rows.select(category(), age_band().alias("age_band")), ["category", "age_band"], "reports")


VICTIM_AGE_BANDS_SQL = f"""
SELECT {q.classify('description')} AS category,
  CASE WHEN victim_age IS NULL OR victim_age <= 0 THEN 'unknown' WHEN victim_age <= 17 THEN '1-17'
       WHEN victim_age <= 29 THEN '18-29' WHEN victim_age <= 44 THEN '30-44' WHEN victim_age <= 64 THEN '45-64'
       ELSE '65+' END AS age_band, COUNT(*) AS reports
FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------- codes and versions

def _distinct_codes() -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.col("mo_codes"), lambda x: x.isNotNull())))


def mo_code_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports listing each modus-operandi code, and their share of all current reports."""
    rows = current(reports(spark, base_dir), ["mo_codes"])
    counts = count_by(rows.select(F.explode(_distinct_codes()).alias("mo_code")), "mo_code", "reports")
    all_reports = rows.agg(F.count(F.lit(1))).scalar()
    return with_share(counts, "reports", total=all_reports)


MO_CODE_FREQUENCIES_SQL = f"""
SELECT mo_code, COUNT(*) AS reports, COUNT(*) / (SELECT COUNT(*) FROM {q.CURRENT_OFFENCES}) AS share FROM (
  SELECT DISTINCT report_id, unnest(mo_codes) AS mo_code FROM {q.CURRENT_OFFENCES})
WHERE mo_code IS NOT NULL GROUP BY 1"""


def mo_code_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current reports list each unordered pair of different codes.

    Pairs are formed within one report's own (small) code list: the list is
    exploded twice and ordered pairs a < b are kept, all in generated code.
    """
    rows = current(reports(spark, base_dir), ["mo_codes"]).select(_distinct_codes().alias("codes")) \
        .where(F.size("codes") >= 2)
    firsts = rows.select(F.explode("codes").alias("code_a"), "codes")
    pairs = firsts.select("code_a", F.explode("codes").alias("code_b")).where(F.col("code_a") < F.col("code_b"))
    return count_by(pairs, ["code_a", "code_b"], "reports")


MO_CODE_PAIRS_SQL = f"""
WITH c AS (SELECT DISTINCT report_id, unnest(mo_codes) AS code FROM {q.CURRENT_OFFENCES})
SELECT a.code AS code_a, b.code AS code_b, COUNT(*) AS reports FROM c a JOIN c b
  ON a.report_id = b.report_id AND a.code < b.code
WHERE a.code IS NOT NULL AND b.code IS NOT NULL GROUP BY ALL"""


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of the same report.

    Repeated deliveries collapse before the window, which leaves each report
    its few distinct versions.
    """
    versions = reports(spark, base_dir).select(KEY, UPDATED, "status").distinct()
    in_order = Window.partitionBy(KEY).orderBy(UPDATED)
    steps = versions.select(F.lag("status").over(in_order).alias("from_status"), F.col("status").alias("to_status"),
                            F.lag(UPDATED).over(in_order).alias("_before")).where(F.col("_before").isNotNull())
    return count_by(steps, ["from_status", "to_status"], "transitions")


STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, COUNT(*) AS transitions FROM (
  SELECT lag(status) OVER (PARTITION BY report_id ORDER BY updated_at) AS from_status, status AS to_status,
    lag(updated_at) OVER (PARTITION BY report_id ORDER BY updated_at) AS prev
  FROM (SELECT DISTINCT report_id, updated_at, status FROM offence_reports)) WHERE prev IS NOT NULL GROUP BY ALL"""


def description_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw descriptions grouped by their case- and space-normalised text."""
    rows = reports(spark, base_dir).select("description").where(F.col("description").isNotNull())
    return rows.groupBy(normalize_description("description").alias("normalized")).agg(
        F.count_distinct("description").alias("variants"), F.count(F.lit(1)).alias("rows"))


def _normalized_sql(x: str) -> str:
    ws = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return f"regexp_replace(regexp_replace(lower({x}), '{ws}', ' ', 'g'), '^ | $', '', 'g')"


DESCRIPTION_VARIANTS_SQL = f"""
SELECT {_normalized_sql('description')} AS normalized, COUNT(DISTINCT description) AS variants, COUNT(*) AS rows
FROM offence_reports WHERE description IS NOT NULL GROUP BY 1"""



def district_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per area, reporting district and category: which districts drive a category."""
    rows = current(reports(spark, base_dir), ["area_name", "reporting_district", "description"]) \
        .where(F.col("description").isNotNull())
    return count_by(rows.select("area_name", "reporting_district", category()),
                    ["area_name", "reporting_district", "category"], "reports")


DISTRICT_CATEGORY_COUNTS_SQL = f"""
SELECT area_name, reporting_district, {q.classify('description')} AS category, COUNT(*) AS reports
FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL GROUP BY 1, 2, 3"""


def victim_sex_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports per category and recorded victim sex ('unknown' when missing), with the share in the category."""
    rows = current(reports(spark, base_dir), ["description", "victim_sex"]).where(F.col("description").isNotNull())
    sex = F.coalesce(F.col("victim_sex"), F.lit("unknown")).alias("victim_sex")
    counts = count_by(rows.select(category(), sex), ["category", "victim_sex"], "reports")
    return with_share_within(counts, "reports", "category")


VICTIM_SEX_BY_CATEGORY_SQL = f"""
SELECT category, victim_sex, COUNT(*) AS reports, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY category) AS share
FROM (SELECT {q.classify('description')} AS category, coalesce(victim_sex, 'unknown') AS victim_sex
  FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL) GROUP BY 1, 2"""


def premise_repeat_offences(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each area, the k premise types with the most current reports (repeat locations)."""
    rows = current(reports(spark, base_dir), ["area_name", "premise"]).where(F.col("premise").isNotNull())
    ranked = top_k_per_group(count_by(rows, ["area_name", "premise"], "reports"), "area_name", "reports",
                             "premise", k)
    return ranked.select("area_name", F.col("rank").cast("int"), "premise", "reports")


PREMISE_REPEAT_OFFENCES_SQL = f"""
SELECT area_name, CAST(rank AS INTEGER) AS rank, premise, reports FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY reports DESC, premise) AS rank FROM (
    SELECT area_name, premise, COUNT(*) AS reports FROM {q.CURRENT_OFFENCES}
    WHERE premise IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"""


def weapon_trend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per occurrence year and category: current reports, those with a recorded weapon, and that share."""
    rows = current(reports(spark, base_dir), ["description", "occurred_at", "weapon"]) \
        .where(F.col("description").isNotNull() & F.col("occurred_at").isNotNull())
    out = rows.groupBy(F.year("occurred_at").alias("year"), category()).agg(
        F.count(F.lit(1)).alias("reports"), F.count("weapon").alias("with_weapon"))
    return out.withColumn("weapon_share", F.col("with_weapon") / F.col("reports"))


WEAPON_TREND_BY_YEAR_SQL = f"""
SELECT CAST(year(occurred_at) AS INTEGER) AS year, {q.classify('description')} AS category, COUNT(*) AS reports,
  COUNT(weapon) AS with_weapon, COUNT(weapon) / COUNT(*) AS weapon_share
FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1, 2"""
