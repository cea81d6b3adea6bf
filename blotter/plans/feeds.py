"""Raw comma-separated feed files: one row per text line.

Four feeds arrive as text files: ``rates`` (year, area, rate, violent,
property; no header), ``offences``, ``places`` and ``periods`` (each with a
header line, sometimes repeated mid-file). These jobs split lines into
fields by position, validate and quarantine bad lines, drop repeated
headers, parse the offences feed as real CSV, and run the four whole
report jobs that read feed lines and store one headed result file each.

Everything is per-line column expressions plus grouped counts; a file's
header is joined back to its lines by file name, one row per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.classify import DEFAULT_RULES, classify
from blotter.functions.fields import csv_field, field, split_csv, split_plain, strip_one_cr
from blotter.functions.parse import (
    DECIMAL_NUMERAL,
    is_int_numeral,
    parse_decimal,
    parse_int,
    year_before,
    year_third_slash_part,
)
from blotter.functions.text import trim_control
from blotter.operators.aggregates import count_by, mean_by, with_share_within
from blotter.operators.filters import filter_min_fields, filter_year_optional
from blotter.operators.ranking import sort_by_key, top_k
from blotter.plans import sqltext as q
from blotter.session import fresh_dir, job_dir
from blotter.sources.delimited import select_fields
from blotter.sources.sinks import read_headed_csv, write_headed_csv
from blotter.tables import REPORT_LINES, read_table


@dataclass(frozen=True)
class Feed:
    """Where a feed keeps the fields its reports need (zero-based positions)."""
    name: str
    date_field: int
    label_field: int
    min_fields: int
    rate_field: int | None = None


FEEDS = {
    "rates": Feed("rates", date_field=0, label_field=1, min_fields=3, rate_field=2),
    "offences": Feed("offences", date_field=6, label_field=1, min_fields=7),
    "places": Feed("places", date_field=3, label_field=9, min_fields=10),
    "periods": Feed("periods", date_field=4, label_field=5, min_fields=6),
}

# First field of a header line in the offences, places and periods feeds.
HEADER_FIRST_FIELDS = ("report_id", "incident_id", "ccn")


def feed_lines(spark: SparkSession, base_dir: str, feed: str | None = None) -> DataFrame:
    lines = read_table(spark, base_dir, REPORT_LINES)
    return lines if feed is None else lines.where(F.col("feed") == feed)


def _by_feed(pick) -> Column:
    """A CASE over the feed column, with one expression per feed."""
    out = None
    for name, spec in FEEDS.items():
        value = pick(spec)
        if value is None:
            continue
        out = F.when(F.col("feed") == name, value) if out is None else out.when(F.col("feed") == name, value)
    return out


def feed_year(tokens: Column, spec: Feed) -> Column | None:
    """The year a feed's line carries, NULL when it does not parse; None for feeds without one."""
    date = field(tokens, spec.date_field)
    if spec.name == "rates":
        return parse_int(date)
    if spec.name == "offences":
        return year_before(date, "/")
    if spec.name == "places":
        return year_third_slash_part(date)
    return None


# ---------------------------------------------------------------- splitting and validation

def project_feed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split at every comma, with the fields each feed's reports need."""
    lines = feed_lines(spark, base_dir).select("line_id", "feed", split_plain("line").alias("t"))
    return lines.select(
        "line_id", "feed", F.size("t").alias("field_count"),
        _by_feed(lambda s: field(F.col("t"), s.date_field)).alias("date_text"),
        _by_feed(lambda s: field(F.col("t"), s.label_field)).alias("label"),
        _by_feed(lambda s: field(F.col("t"), s.rate_field) if s.rate_field is not None else None).alias("rate_text"),
    )


def _sql_field(i: int) -> str:
    return f"string_split(line, ',')[{i + 1}]"


PROJECT_FEED_FIELDS_SQL = f"""
SELECT line_id, feed, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count,
  CASE feed WHEN 'rates' THEN {_sql_field(0)} WHEN 'offences' THEN {_sql_field(6)}
    WHEN 'places' THEN {_sql_field(3)} WHEN 'periods' THEN {_sql_field(4)} END AS date_text,
  CASE feed WHEN 'rates' THEN {_sql_field(1)} WHEN 'offences' THEN {_sql_field(1)}
    WHEN 'places' THEN {_sql_field(9)} WHEN 'periods' THEN {_sql_field(5)} END AS label,
  CASE feed WHEN 'rates' THEN {_sql_field(2)} END AS rate_text
FROM report_lines"""


def line_reason(line: Column, feed: Column, strip_cr: bool = True) -> Column:
    """First validation failure of a raw line ('empty', 'header', 'short', 'bad_date', 'bad_rate') or 'ok'.

    The line is checked without one trailing carriage return (``strip_cr``),
    unless the reader already removed it.
    """
    text = strip_one_cr(line) if strip_cr else line
    tokens = split_plain(text)
    reason = F.when(text.rlike(r"^\s*$"), "empty") \
              .when(field(tokens, 0).isin(*HEADER_FIRST_FIELDS), "header")
    for name, spec in FEEDS.items():
        reason = reason.when((feed == name) & (F.size(tokens) < spec.min_fields), "short")
    for name, spec in FEEDS.items():
        year = feed_year(tokens, spec)
        if year is not None:
            reason = reason.when((feed == name) & year.isNull(), "bad_date")
    rate_ok = field(tokens, FEEDS["rates"].rate_field).rlike(DECIMAL_NUMERAL)
    reason = reason.when((feed == "rates") & ~rate_ok, "bad_rate")
    return reason.otherwise("ok")


def validated_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", line_reason(F.col("line"), F.col("feed")))


def validate_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's first failing check or 'ok'; clean and quarantined lines are stored apart.

    Lines are validated once and written once, partitioned into
    ``outcome=clean`` (reason 'ok') and ``outcome=quarantine`` (with the
    reason); the result is read back from the stored table.
    """
    checked = validated_lines(feed_lines(spark, base_dir))
    outcome = F.when(F.col("reason") == "ok", "clean").otherwise("quarantine").alias("outcome")
    path = fresh_dir(spark, "validate_feed_lines")
    checked.select("*", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select("line_id", "feed", "reason")


def _reason_sql() -> str:
    text = "regexp_replace(line, '\\r$', '')"

    def f(i: int) -> str:
        return f"string_split({text}, ',')[{i + 1}]"
    n = f"len(string_split({text}, ','))"
    return f"""CASE WHEN regexp_matches({text}, '^\\s*$') THEN 'empty'
  WHEN {f(0)} IN ('report_id', 'incident_id', 'ccn') THEN 'header'
  WHEN (feed = 'rates' AND {n} < 3) OR (feed = 'offences' AND {n} < 7) OR (feed = 'places' AND {n} < 10)
    OR (feed = 'periods' AND {n} < 6) THEN 'short'
  WHEN (feed = 'rates' AND {q.parse_int(f(0))} IS NULL)
    OR (feed = 'offences' AND {q.year_before(f(6), '/')} IS NULL)
    OR (feed = 'places' AND {q.year_third_slash_part(f(3))} IS NULL) THEN 'bad_date'
  WHEN feed = 'rates' AND NOT regexp_matches({f(2)}, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$') THEN 'bad_rate'
  ELSE 'ok' END"""


VALIDATE_FEED_LINES_SQL = f"SELECT line_id, feed, {_reason_sql()} AS reason FROM report_lines"


def feed_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per feed and validation reason, with the share of the feed's lines."""
    checked = validated_lines(feed_lines(spark, base_dir).select("feed", "line"))
    return with_share_within(count_by(checked, ["feed", "reason"], "lines"), "lines", "feed")


FEED_QUALITY_SUMMARY_SQL = f"""
SELECT feed, reason, COUNT(*) AS lines, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY feed) AS share
FROM ({VALIDATE_FEED_LINES_SQL}) GROUP BY 1, 2"""


def drop_repeated_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without their file's header, wherever the header text appears.

    A file's header is its first line when that is not empty and its first
    field is not an integer numeral. There is one header row per file.
    """
    lines = feed_lines(spark, base_dir)
    headers = lines.where((F.col("line_no") == 1) & (F.col("line") != "")
                          & ~is_int_numeral(field(split_plain("line"), 0))) \
                   .select("file_name", F.col("line").alias("_header"))
    joined = lines.join(headers, "file_name", "left")
    kept = joined.where(F.col("_header").isNull() | ~F.col("line").contains(F.col("_header")))
    return kept.select("line_id", "feed", "file_name", "line_no", "line")


DROP_REPEATED_HEADERS_SQL = f"""
WITH h AS (SELECT file_name, line AS header FROM report_lines WHERE line_no = 1 AND line <> ''
  AND NOT regexp_matches(string_split(line, ',')[1], '^\\s*[+-]?[0-9]+\\s*$'))
SELECT l.line_id, l.feed, l.file_name, l.line_no, l.line FROM report_lines l LEFT JOIN h USING (file_name)
WHERE h.header IS NULL OR NOT contains(l.line, h.header)"""


# ---------------------------------------------------------------- the offences feed as real CSV

OFFENCE_CSV_FIELDS = ("report_id", "description", "area", "premise", "weapon", "status", "date_reported",
                      "lat", "lon")


def parsed_offence_lines(lines: DataFrame) -> DataFrame:
    """Offence lines parsed with CSV quoting, with field_count; empty and header lines removed."""
    tokens = split_csv(strip_one_cr("line"))
    parsed = lines.select("line_id", "line", tokens.alias("t")) \
                  .where((F.col("line") != "") & (F.coalesce(csv_field(F.col("t"), 0), F.lit("")) != "report_id"))
    fields = {name: csv_field(F.col("t"), i) for i, name in enumerate(OFFENCE_CSV_FIELDS)}
    return parsed.select(
        "line_id", F.size("t").alias("field_count"),
        parse_int(fields["report_id"], "bigint").alias("report_id"),
        *[fields[n].alias(n) for n in ("description", "area", "premise", "weapon", "status", "date_reported")],
        parse_decimal(fields["lat"]).alias("lat"), parse_decimal(fields["lon"]).alias("lon"))


def offence_rows(lines: DataFrame) -> DataFrame:
    return parsed_offence_lines(lines).where(F.col("field_count") >= FEEDS["offences"].min_fields) \
                                      .drop("field_count")


def parse_offence_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed report rows from the offences feed; lines with fewer than seven fields are quarantined."""
    lines = feed_lines(spark, base_dir, "offences").select("line_id", "line")
    short = parsed_offence_lines(lines).where(F.col("field_count") < FEEDS["offences"].min_fields) \
                                       .select("line_id", "field_count")
    short.join(lines, "line_id").write.mode("overwrite") \
         .parquet(job_dir(spark, "parse_offence_lines", base_dir) + "/quarantine")
    return offence_rows(lines)


def top_offence_categories_quoted(spark: SparkSession, base_dir: str, years: tuple[int, int] = (2017, 2022),
                                  k: int = 5) -> DataFrame:
    """The k most frequent categories for the year range from the offences feed parsed as CSV."""
    rows = offence_rows(feed_lines(spark, base_dir, "offences").select("line_id", "line"))
    kept = rows.where(F.col("description").isNotNull() & year_before("date_reported", "/").between(*years))
    counts = count_by(kept.select(classify("description").alias("category")), "category", "occurrences")
    return top_k(counts, "occurrences", "category", k)


# ---------------------------------------------------------------- whole report jobs over feed lines

def report_fields(spec: Feed) -> dict[str, int]:
    """The positions of the fields a feed's report needs: date_text, label and, for rates, rate_text."""
    fields = {"date_text": spec.date_field, "label": spec.label_field}
    return fields if spec.rate_field is None else fields | {"rate_text": spec.rate_field}


def _fields(lines: DataFrame, feed: str) -> DataFrame:
    """A feed's report fields from raw lines split at every comma, short lines dropped."""
    spec = FEEDS[feed]
    split = filter_min_fields(lines.select(split_plain("line").alias("t")), "t", spec.min_fields)
    return select_fields(split, "t", report_fields(spec))


def rate_means(rows: DataFrame, years: tuple[int, int] = (2017, 2021)) -> DataFrame:
    """Mean rate per year from the rates feed's fields, every readable row counted."""
    typed = rows.select(parse_int("date_text").alias("year"), parse_decimal("rate_text").alias("rate")) \
        .where(F.col("year").between(*years) & F.col("rate").isNotNull())
    return sort_by_key(mean_by(typed, "year", "rate", "mean_rate"), "year")


def top_categories(rows: DataFrame, years: tuple[int, int] = (2017, 2022), k: int = 5,
                   rules=DEFAULT_RULES) -> DataFrame:
    """The k most frequent categories among the offences feed's rows dated in the year range."""
    dated = rows.where(year_before("date_text", "/").between(*years)).select(classify("label", rules).alias("category"))
    return top_k(count_by(dated, "category", "occurrences"), "occurrences", "category", k)


def top_places(rows: DataFrame, years: tuple[int, int] = (2020, 2022), k: int = 5) -> DataFrame:
    """The k trimmed cities with the most rows of the places feed starting in the year range."""
    dated = rows.where(year_third_slash_part("date_text").between(*years)).select(trim_control("label").alias("city"))
    return top_k(count_by(dated, "city", "occurrences"), "occurrences", "city", k)


def top_periods(rows: DataFrame, year: int | None = None, k: int = 5) -> DataFrame:
    """The k most frequent verbatim shift labels of the periods feed, optionally of one year."""
    kept = filter_year_optional(rows, year_before("date_text", "-"), year).select(F.col("label").alias("period"))
    return top_k(count_by(kept, "period", "occurrences"), "occurrences", "period", k)


def rate_means_from_lines(lines: DataFrame, years: tuple[int, int] = (2017, 2021)) -> DataFrame:
    return rate_means(_fields(lines, "rates"), years)


def top_categories_from_lines(lines: DataFrame, years: tuple[int, int] = (2017, 2022), k: int = 5,
                              rules=DEFAULT_RULES) -> DataFrame:
    return top_categories(_fields(lines, "offences"), years, k, rules)


def top_cities_from_lines(lines: DataFrame, years: tuple[int, int] = (2020, 2022), k: int = 5) -> DataFrame:
    return top_places(_fields(lines, "places"), years, k)


def top_periods_from_lines(lines: DataFrame, year: int | None = None, k: int = 5) -> DataFrame:
    return top_periods(_fields(lines, "periods"), year, k)


def _store(df: DataFrame, out_dir: str, header: list[str], order: list[Column], numeric: list[str],
           names: list[str], numeric_type: str) -> DataFrame:
    """Write the result as one headed CSV file (failing if the folder exists) and read it back."""
    spark = df.sparkSession
    write_headed_csv(df, out_dir, header, order, mode="error")
    back = read_headed_csv(spark, out_dir, numeric=numeric, numeric_type=numeric_type)
    return back.select(*[F.col(h).alias(n) for h, n in zip(header, names)])


def rates_report(spark: SparkSession, base_dir: str, out_dir: str, years: tuple[int, int] = (2017, 2021)) -> DataFrame:
    means = rate_means_from_lines(feed_lines(spark, base_dir, "rates"), years)
    stored = _store(means, out_dir, ["Year", "CrimeRate"], [F.col("year")], ["Year", "CrimeRate"],
                    ["year", "mean_rate"], "double")
    return sort_by_key(stored.select(F.col("year").cast("int"), "mean_rate"), "year")


def offences_report(spark: SparkSession, base_dir: str, out_dir: str, years: tuple[int, int] = (2017, 2022),
                    k: int = 5) -> DataFrame:
    top = top_categories_from_lines(feed_lines(spark, base_dir, "offences"), years, k)
    return _store(top, out_dir, ["CrimeType", "Occurrence"], [F.desc("occurrences"), F.asc("category")],
                  ["Occurrence"], ["category", "occurrences"], "bigint")


def places_report(spark: SparkSession, base_dir: str, out_dir: str, years: tuple[int, int] = (2020, 2022),
                  k: int = 5) -> DataFrame:
    top = top_cities_from_lines(feed_lines(spark, base_dir, "places"), years, k)
    return _store(top, out_dir, ["City", "Occurrence"], [F.desc("occurrences"), F.asc("city")],
                  ["Occurrence"], ["city", "occurrences"], "bigint")


def periods_report(spark: SparkSession, base_dir: str, out_dir: str, k: int = 5) -> DataFrame:
    top = top_periods_from_lines(feed_lines(spark, base_dir, "periods"), None, k)
    return _store(top, out_dir, ["Time", "Occurrence"], [F.desc("occurrences"), F.asc("period")],
                  ["Occurrence"], ["period", "occurrences"], "bigint")


def yearly_mean_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole yearly-rate job over the rates feed lines, stored as a new headed file."""
    return rates_report(spark, base_dir, fresh_dir(spark, "yearly_mean_rate_report"))


def top_offence_categories_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole offence job over the offences feed lines, stored as a new headed file."""
    return offences_report(spark, base_dir, fresh_dir(spark, "top_offence_categories_report"))


def top_cities_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole city job over the places feed lines, stored as a new headed file."""
    return places_report(spark, base_dir, fresh_dir(spark, "top_cities_report"))


def top_day_periods_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole time-of-day job over the periods feed lines, stored as a new headed file."""
    return periods_report(spark, base_dir, fresh_dir(spark, "top_day_periods_report"))


def _feed_field_sql(i: int) -> str:
    return f"string_split(line, ',')[{i + 1}]"


YEARLY_MEAN_RATE_REPORT_SQL = f"""
SELECT year, {q.exact_mean('rate')} AS mean_rate FROM (
  SELECT {q.parse_int(_feed_field_sql(0))} AS year, {q.parse_decimal(_feed_field_sql(2))} AS rate
  FROM report_lines WHERE feed = 'rates' AND len(string_split(line, ',')) >= 3)
WHERE year BETWEEN 2017 AND 2021 AND rate IS NOT NULL GROUP BY year ORDER BY year"""

TOP_OFFENCE_CATEGORIES_REPORT_SQL = f"""
SELECT {q.classify(_feed_field_sql(1))} AS category, COUNT(*) AS occurrences FROM report_lines
WHERE feed = 'offences' AND len(string_split(line, ',')) >= 7
  AND {q.year_before(_feed_field_sql(6), '/')} BETWEEN 2017 AND 2022
GROUP BY 1 ORDER BY occurrences DESC, category LIMIT 5"""

TOP_CITIES_REPORT_SQL = f"""
SELECT {q.trim_control(_feed_field_sql(9))} AS city, COUNT(*) AS occurrences FROM report_lines
WHERE feed = 'places' AND len(string_split(line, ',')) >= 10
  AND {q.year_third_slash_part(_feed_field_sql(3))} BETWEEN 2020 AND 2022
GROUP BY 1 ORDER BY occurrences DESC, city LIMIT 5"""

TOP_DAY_PERIODS_REPORT_SQL = f"""
SELECT {_feed_field_sql(5)} AS period, COUNT(*) AS occurrences FROM report_lines
WHERE feed = 'periods' AND len(string_split(line, ',')) >= 6
GROUP BY 1 ORDER BY occurrences DESC, period LIMIT 5"""
