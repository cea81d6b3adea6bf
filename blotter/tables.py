"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OFFENCE_REPORTS = "offence_reports"
INCIDENT_REPORTS = "incident_reports"
SHIFT_INCIDENTS = "shift_incidents"
AREA_RATES = "area_rates"
CITY_POPULATION = "city_population"
REPORT_LINES = "report_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
