"""Writing results: headerless text lines and single-file headed CSV reports.

Results written here are already aggregated (a handful of rows), so they
are gathered into one partition just before the write to make one file in
a stated order; the heavy work stays distributed upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.lines import scan_lines

# CSV settings that write values verbatim: doubled quotes inside quoted
# fields, no trimming, empty text as an empty field.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def format_line(*cols: Column | str, sep: str = ",") -> Column:
    """Join values with ``sep``, unquoted; NULL becomes an empty field, keeping its separator."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def one_ordered_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Gather a small result into one partition in the given order."""
    return df.repartition(1).sortWithinPartitions(*order_by)


def write_lines(df: DataFrame, line: Column, path: str, order_by: Sequence[Column | str],
                mode: str = "error") -> None:
    """Write one text line per row into a folder, as a single ordered file.

    With the default mode the write fails if the folder already exists.
    """
    (one_ordered_partition(df, order_by).select(line.alias("value"))
        .write.mode(mode).option("lineSep", "\n").text(path))


def write_headed_csv(df: DataFrame, path: str, header: Sequence[str], order_by: Sequence[Column | str],
                     mode: str = "error") -> None:
    """Write a result as one CSV file with exactly one header line.

    ``header`` renames the columns in order. Mode 'overwrite' replaces an
    earlier write, so repeating it still leaves one file with one header.
    """
    renamed = [F.col(c).alias(h) for c, h in zip(df.columns, header)]
    one_ordered_partition(df, order_by).select(*renamed).write.mode(mode).options(**_CSV_WRITE).csv(path)


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the part files written into ``path``: line_no and line."""
    return scan_lines(spark, path, path_glob="part-*").select("line_no", "line")


def read_headed_csv(spark: SparkSession, path: str, numeric: Sequence[str] = (),
                    numeric_type: str = "bigint") -> DataFrame:
    """Read headed CSV report files into a typed table.

    Column names come from the header. Lines equal to the header that appear
    again later in a file are not data. Text keeps leading and trailing
    spaces and quotes are resolved; an empty text field reads as '' (the
    file cannot tell it from a missing value). Columns named in ``numeric``
    are read as ``numeric_type`` (NULL if unreadable).
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", "\u0000").option("pathGlobFilter", "part-*")
           .csv(path))
    names = raw.columns
    is_header = F.lit(True)
    for name in names:
        is_header = is_header & (F.col(name) == F.lit(name))
    data = raw.where(~F.coalesce(is_header, F.lit(False)))
    return data.select(*[
        F.col(n).try_cast(numeric_type).alias(n) if n in numeric else F.coalesce(F.col(n), F.lit("")).alias(n)
        for n in names])
