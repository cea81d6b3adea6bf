"""Row filters over parsed fields: year ranges, numeric text, field counts, headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from blotter.functions.parse import DECIMAL_NUMERAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_year_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Rows whose year lies in [lo, hi], both ends inclusive.

    For an integer year column this is a BETWEEN. For a date or timestamp
    column it is the half-open range [lo-01-01, (hi+1)-01-01), which Parquet
    scans can use to skip row groups (a year() expression could not).
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        start, end = dt.datetime(lo, 1, 1), dt.datetime(hi + 1, 1, 1)
        if isinstance(dtype, DateType):
            start, end = start.date(), end.date()
        return df.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))
    return df.where(F.col(col).between(lo, hi))


def filter_min_fields(df: DataFrame, tokens: str, n: int) -> DataFrame:
    """Rows whose split line has at least ``n`` fields."""
    return df.where(F.size(tokens) >= n)


def filter_numeric(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text is a finite decimal number (which also removes header lines)."""
    return df.where(F.col(col).rlike(DECIMAL_NUMERAL))


def filter_year_optional(df: DataFrame, col: Column | str, year: int | None = None) -> DataFrame:
    """All rows by default; only rows of ``year`` when one is given."""
    return df if year is None else df.where(_col(col) == year)


def drop_header_lines(df: DataFrame, col: str, header: str) -> DataFrame:
    """Rows whose text does not contain the header text anywhere."""
    return df.where(~F.col(col).contains(header))
