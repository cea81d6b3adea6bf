"""Chart-ready report tables and stored report files.

The four standard reports are the yearly mean rate, the top offence
categories, the top cities and the top shift labels. This module stores
them as single headed CSV files (one folder per report, resumable), shapes
them for charts (pie shares, ranked bar positions) and writes or reads the
stored forms.

All results here are small (at most a few rows per report): they are
gathered into one partition only after the distributed aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import with_position
from blotter.plans import incidents, offences, rates, shifts
from blotter.session import fresh_dir, job_dir
from blotter.sources import fs
from blotter.sources.fs import content_version
from blotter.sources.sinks import format_line, read_headed_csv, read_result_lines, write_headed_csv, write_lines
from blotter.tables import AREA_RATES, INCIDENT_REPORTS, OFFENCE_REPORTS, SHIFT_INCIDENTS, table_path


@dataclass(frozen=True)
class Report:
    name: str
    header: tuple[str, str]
    label: str
    value: str
    build: Callable[[SparkSession, str], DataFrame]
    by_rank: bool


REPORTS = (
    Report("rates", ("Year", "CrimeRate"), "year", "mean_rate", rates.yearly_mean_rate, by_rank=False),
    Report("offences", ("CrimeType", "Occurrence"), "category", "occurrences",
           offences.top_offence_categories, by_rank=True),
    Report("cities", ("City", "Occurrence"), "city", "occurrences", incidents.top_cities, by_rank=True),
    Report("periods", ("Time", "Occurrence"), "period", "occurrences", shifts.top_day_periods, by_rank=True),
)


def _file_order(report: Report) -> list[Column]:
    if report.by_rank:
        return [F.col(report.value).desc(), F.col(report.label).asc()]
    return [F.col(report.label).asc()]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A stored report is complete once its write committed (the success marker exists)."""
    return fs.exists(spark, folder + "/_SUCCESS")


def store_result(result: DataFrame, report: Report, folder: str, mode: str) -> None:
    """Store a report's result as one headed CSV file in ``folder``, in the report's order."""
    write_headed_csv(result, folder, list(report.header), _file_order(report), mode=mode)


def store_report(spark: SparkSession, base_dir: str, report: Report, folder: str) -> None:
    """Compute one report and store it as one headed CSV file in ``folder``, replacing any partial output."""
    store_result(report.build(spark, base_dir), report, folder, mode="overwrite")


def read_stored_report(spark: SparkSession, report: Report, folder: str) -> DataFrame:
    """A stored report as (report, position, label, value)."""
    label_h, value_h = report.header
    back = read_headed_csv(spark, folder, numeric=[value_h], numeric_type="double")
    rows = back.select(F.col(label_h).cast("string").alias("label"), F.col(value_h).alias("value"))
    if report.by_rank:
        ranked = with_position(rows, "value", "label")
    else:
        ranked = rows.withColumn("position", F.row_number().over(Window.orderBy(F.col("label").cast("int"))))
    return ranked.select(F.lit(report.name).alias("report"), F.col("position").cast("int"), "label", "value")


def run_reports(spark: SparkSession, base_dir: str, out_dir: str, stop_after: int | None = None) -> DataFrame:
    """Run the four reports in order, storing each in ``out_dir/<report>``.

    Reports whose stored output is complete are not run again, so a rerun
    after a stop resumes with the first missing or incomplete report.
    ``stop_after`` ends the run after that many reports were written (to
    exercise resuming). Returns the stored rows of the completed reports.
    """
    written = 0
    for report in REPORTS:
        folder = f"{out_dir}/{report.name}"
        if is_complete(spark, folder):
            continue
        if stop_after is not None and written >= stop_after:
            break
        store_report(spark, base_dir, report, folder)
        written += 1
    parts = [read_stored_report(spark, r, f"{out_dir}/{r.name}") for r in REPORTS
             if is_complete(spark, f"{out_dir}/{r.name}")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four reports stored as chart-ready files; a rerun resumes instead of redoing finished ones.

    The folder belongs to one state of the input files, so changed input is reported afresh.
    """
    version = content_version(spark, [table_path(base_dir, t) for t in (AREA_RATES, OFFENCE_REPORTS, INCIDENT_REPORTS, SHIFT_INCIDENTS)])
    return run_reports(spark, base_dir, f"{job_dir(spark, 'run_all_reports', base_dir)}/{version}")


def ranked_bar_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three top-five reports with their bar order as an explicit position."""
    parts = []
    for report in REPORTS:
        if not report.by_rank:
            continue
        result = report.build(spark, base_dir).select(
            F.lit(report.name).alias("chart"), F.col(report.label).alias("label"),
            F.col(report.value).alias("occurrences"))
        parts.append(with_position(result, "occurrences", "label"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("chart", F.col("position").cast("int"), "label", "occurrences")


def write_result_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean rates stored as headerless 'year,mean_rate' lines in a new folder, read back."""
    folder = fresh_dir(spark, "write_result_lines")
    means = rates.yearly_mean_rate(spark, base_dir)
    write_lines(means, format_line("year", "mean_rate"), folder, [F.col("year")], mode="error")
    lines = read_result_lines(spark, folder)
    return lines.select(F.substring_index("line", ",", 1).cast("int").alias("year"), "line")


def write_headed_result(spark: SparkSession, base_dir: str, repeats: int = 2) -> DataFrame:
    """Top offence categories stored as one CSV file with one header, written ``repeats`` times."""
    folder = fresh_dir(spark, "write_headed_result")
    top = offences.top_offence_categories(spark, base_dir)
    for _ in range(max(1, repeats)):
        write_headed_csv(top, folder, ["CrimeType", "Occurrence"],
                         [F.col("occurrences").desc(), F.col("category").asc()], mode="overwrite")
    return read_result_lines(spark, folder).select(F.col("line_no").cast("int"), "line")


def load_headed_report(spark: SparkSession, folder: str) -> DataFrame:
    """A stored offence report read back as (CrimeType, Occurrence), repeated headers skipped."""
    return read_headed_csv(spark, folder, numeric=["Occurrence"], numeric_type="bigint")


def _ranked_sql(sql: str, label: str, value: str, name: str, value_type: str) -> str:
    return (f"SELECT '{name}' AS {{kind}}, CAST(row_number() OVER (ORDER BY {value} DESC, {label}) AS INTEGER) "
            f"AS position, {label} AS label, CAST({value} AS {value_type}) AS {{value}} FROM ({sql})")


def stored_reports_sql(means: str, categories: str, cities: str, periods: str) -> str:
    """The rows of four stored reports, given the SQL of each."""
    return "\nUNION ALL\n".join([
        f"SELECT 'rates' AS report, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, "
        f"CAST(year AS VARCHAR) AS label, mean_rate AS value FROM ({means})",
        _ranked_sql(categories, "category", "occurrences", "offences", "DOUBLE").format(kind="report", value="value"),
        _ranked_sql(cities, "city", "occurrences", "cities", "DOUBLE").format(kind="report", value="value"),
        _ranked_sql(periods, "period", "occurrences", "periods", "DOUBLE").format(kind="report", value="value"),
    ])


RUN_ALL_REPORTS_SQL = stored_reports_sql(rates.YEARLY_MEAN_RATE_SQL, offences.TOP_OFFENCE_CATEGORIES_SQL,
                                         incidents.TOP_CITIES_SQL, shifts.TOP_DAY_PERIODS_SQL)

RANKED_BAR_SERIES_SQL = "\nUNION ALL\n".join([
    _ranked_sql(offences.TOP_OFFENCE_CATEGORIES_SQL, "category", "occurrences", "offences", "BIGINT"),
    _ranked_sql(incidents.TOP_CITIES_SQL, "city", "occurrences", "cities", "BIGINT"),
    _ranked_sql(shifts.TOP_DAY_PERIODS_SQL, "period", "occurrences", "periods", "BIGINT"),
]).format(kind="chart", value="occurrences")

WRITE_HEADED_RESULT_SQL = f"""
SELECT CAST(1 AS INTEGER) AS line_no, 'CrimeType,Occurrence' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY occurrences DESC, category) AS INTEGER),
  CASE WHEN regexp_matches(category, '[,"\\r\\n]') THEN '"' || replace(category, '"', '""') || '"'
       ELSE category END || ',' || CAST(occurrences AS VARCHAR)
FROM ({offences.TOP_OFFENCE_CATEGORIES_SQL})"""
