"""Reading delimited text files by field position.

Feeds are comma-separated text whose layout is known only as positions.
``scan_delimited`` reads a folder of such files and names the wanted fields:
by default every separator splits (no quoting, as the feeds are written);
with ``quoted=True`` double-quoted fields may hold separators.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.fields import csv_field, field, split_csv, split_plain
from blotter.sources.lines import read_lines, scan_lines


def select_fields(df: DataFrame, tokens: str, fields: Mapping[str, int], keep: tuple[str, ...] = ()) -> DataFrame:
    """Name fields of a split line by zero-based position; positions past the end give NULL."""
    return df.select(*keep, *[field(F.col(tokens), i).alias(name) for name, i in fields.items()])


def split_lines(lines: DataFrame, line: str = "line", sep: str = ",", quoted: bool = False) -> DataFrame:
    """Add ``tokens``: the line split at every separator, or as CSV with quoting."""
    if quoted:
        if sep != ",":
            raise ValueError("quoted splitting supports the comma separator")
        return lines.withColumn("tokens", split_csv(line))
    return lines.withColumn("tokens", split_plain(line, sep))


def scan_delimited(spark: SparkSession, path: str, fields: Mapping[str, int], sep: str = ",",
                   quoted: bool = False, numbered: bool = True) -> DataFrame:
    """Read delimited text files into named fields, with field_count, file_name and line_no.

    Without ``numbered`` the last two are left out, which saves storing the
    lines to number them.

    With ``quoted`` the enclosing quotes are removed and empty fields are
    NULL; without it fields are verbatim and empty fields are ''.
    """
    lines = scan_lines(spark, path) if numbered else read_lines(spark, path)
    split = split_lines(lines, "line", sep, quoted) \
        .withColumn("field_count", F.size("tokens"))
    keep = ("file_name", "line_no", "field_count") if numbered else ("field_count",)
    if quoted:
        return split.select(*keep, *[csv_field(F.col("tokens"), i).alias(name) for name, i in fields.items()])
    return select_fields(split, "tokens", fields, keep)
