"""Ingesting raw feed files as they land in a folder.

Each new file is read once: its lines are numbered within the file, the
feed is taken from the file name (the text before its first '_'), every
line is validated, and clean lines and quarantined lines are appended to
two tables. A list of ingested file names is kept as a third table, so a
file landing again under the same name is not ingested twice, and every
micro-batch is committed to all three tables exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.plans.feeds import line_reason
from blotter.sources.lines import number_lines
from blotter.sources.store import BatchLog
from blotter.streaming.jobs import run_until_done

CLEAN = "file_name string, line_no bigint, feed string, line string"
QUARANTINE = "file_name string, line_no bigint, feed string, line string, reason string"
FILES = "file_name string"


def ingest_feed_files(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = None,
                      file_glob: str = "*") -> DataFrame:
    """Ingest every file not yet ingested from ``landing``; returns the clean lines table."""
    clean = BatchLog(spark, f"{out_dir}/clean", StructType.fromDDL(CLEAN))
    quarantine = BatchLog(spark, f"{out_dir}/quarantine", StructType.fromDDL(QUARANTINE))
    files = BatchLog(spark, f"{out_dir}/files", StructType.fromDDL(FILES))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in files.committed():
            return
        raw = batch.select(
            F.col("_metadata.file_path").alias("_file_path"), F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("_raw"))
        fresh = raw.join(files.read(), "file_name", "left_anti")
        lines = number_lines(fresh).withColumn("feed", F.substring_index("file_name", "_", 1))
        checked = lines.withColumn("reason", line_reason(F.col("line"), F.col("feed"), strip_cr=False))
        checked = checked.persist()
        try:
            clean.write(batch_id, checked.where(F.col("reason") == "ok"))
            quarantine.write(batch_id, checked.where(F.col("reason") != "ok"))
            files.write(batch_id, checked.select("file_name").distinct())
        finally:
            checked.unpersist()
        clean.commit(batch_id)
        quarantine.commit(batch_id)
        files.commit(batch_id)

    reader = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.text(landing).select("value", "_metadata")
    run_until_done(stream.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")
    return clean.read()
