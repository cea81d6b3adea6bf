"""Reading folders of raw text files as one row per line with its position.

Spark splits large files into byte ranges read by different tasks, so a
line's number within its file is not known to the task that reads it. The
scan stores the lines as they were split, counts those of every split (one
row per split), turns the counts into per-split starting offsets with a
window over each file's splits, and adds a line's position within its split.
No task ever holds a whole file, and files of any size keep their exact line
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.fields import strip_one_cr
from blotter.session import checkpointed


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every file under ``path`` (column ``line``), without their places: one pass, nothing stored.

    Line breaks are those of ``scan_lines``.
    """
    return spark.read.option("lineSep", "\n").text(path).select(strip_one_cr("value").alias("line"))


def scan_lines(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """One row per line of every file under ``path``: file_name, line_no, line.

    Lines end at '\\n'; one carriage return right before it belongs to the
    line break and is removed. Empty lines are rows with line ''. ``line_no``
    is 1-based within each file.
    """
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("_raw"),
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Number text rows within their files.

    ``raw`` holds _file_path, file_name, _split (byte offset where the row's
    split starts), _seq (increasing within a task) and _raw. Rows of one
    split are read by one task in file order, so (split, seq) is file order.

    The rows are stored once with their split and sequence number, since a
    second reading may cut the files differently. The stored rows are counted
    per split, and each line gets its split's starting offset by a join with
    those counts (one small row per split).
    """
    raw = checkpointed(raw, "feed-lines")
    splits = (raw.groupBy("_file_path", "_split")
                 .agg(F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_lines")))
    before = Window.partitionBy("_file_path").orderBy("_split") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file_path", "_split", "_first_seq",
                            F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["_file_path", "_split"])
               .select("file_name",
                       (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).alias("line_no"),
                       strip_one_cr("_raw").alias("line")))
