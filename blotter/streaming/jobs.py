"""Structured Streaming versions of the incremental jobs.

Every job reads its feed as a stream of files from a folder, keeps its
progress (and any aggregation state) in a checkpoint under ``out_dir``, and
writes to a sink that makes each micro-batch take effect exactly once:

* append-only outputs use the Parquet file sink, whose commit log skips a
  batch that was already written;
* tables that change are updated in ``foreachBatch``: running counts and
  current reports are keyed tables that record only each batch's rows
  (merged on read, compacted periodically), the small top-k table is
  replaced whole; a batch id already in the ledger is skipped, so a batch
  replayed after a failure is not applied twice.

``run_until_done`` processes everything available and stops, which is how a
scheduled job (or a restart after a stop) catches up; the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from blotter.functions.classify import classify
from blotter.functions.timecols import MICROS_PER_DAY, epoch_micros
from blotter.operators.ranking import top_k
from blotter.operators.versions import newest_first
from blotter.sources.store import KeyedTable, VersionedTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` that match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_done(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input (resuming from the checkpoint), then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def keyed_sink(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that records each micro-batch in a keyed table once."""
    def record(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in table.applied_tags():
            return
        table.commit(batch, [tag])
    return record


def versioned_sink(table: VersionedTable, apply: Callable[[DataFrame, DataFrame], DataFrame],
                   key: str | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that merges each micro-batch into a versioned table once."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in table.applied_tags():
            return
        table.commit(apply(table.read(), batch), [tag], partition_key=key)
    return merge


# ---------------------------------------------------------------- offence reports

def stream_category_counts(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                           file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Running rows per offence category; every streamed row counts once."""
    rows = read_stream(spark, source, schema, file_glob, files_per_batch) \
        .where(F.col("description").isNotNull())
    counts = rows.groupBy(classify("description").alias("category")).agg(F.count(F.lit(1)).alias("occurrences"))
    table = KeyedTable(spark, f"{out_dir}/counts", StructType.fromDDL("category string, occurrences bigint"),
                       ["category"])
    sink = keyed_sink(table)
    run_until_done(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint")
    return table.read()


def stream_current_reports(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                           file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The current report table, upserted from every micro-batch; later versions win."""
    rows = read_stream(spark, source, schema, file_glob, files_per_batch)
    table = KeyedTable(spark, f"{out_dir}/current", schema, ["report_id"],
                       order=lambda: [newest_first("updated_at")])
    sink = keyed_sink(table)
    run_until_done(rows.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return table.read()


def late_rows(rows: DataFrame, days: int = 30) -> DataFrame:
    """Versions delivered more than ``days`` x 24 hours after the offence occurred."""
    lag = epoch_micros("updated_at") - epoch_micros("occurred_at")
    return rows.where(F.col("occurred_at").isNotNull() & (lag > days * MICROS_PER_DAY)).select(
        "report_id", "occurred_at", "updated_at", "area_name",
        F.floor(lag / MICROS_PER_DAY).cast("int").alias("lag_days"))


def stream_late_arrivals(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                         file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Audit table of late-delivered versions, appended as they stream in."""
    rows = read_stream(spark, source, schema, file_glob, files_per_batch)
    run_until_done(late_rows(rows).writeStream.format("parquet").option("path", f"{out_dir}/audit")
                   .outputMode("append"), f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/audit")


def as_event_time(c: Column | str) -> Column:
    """A zone-free timestamp as an event-time instant (its wall clock read as UTC)."""
    return F.timestamp_micros(epoch_micros(c))


def stream_daily_counts(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                        lateness: str = "7 days", file_glob: str = "*.parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    """Reports per occurrence day, emitted once the day closes under a lateness allowance.

    Rows whose day closed before they arrived (event time behind the
    watermark) are dropped; the state for a day is released when emitted.
    """
    rows = read_stream(spark, source, schema, file_glob, files_per_batch) \
        .where(F.col("occurred_at").isNotNull()).select(as_event_time("occurred_at").alias("event_time"))
    daily = rows.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 day")) \
                .agg(F.count(F.lit(1)).alias("reports"))
    day = F.date_add(F.to_date(F.lit("1970-01-01")),
                     F.floor(F.unix_micros(F.col("window.start")) / MICROS_PER_DAY).cast("int"))
    out = daily.select(day.alias("day"), "reports")
    run_until_done(out.writeStream.format("parquet").option("path", f"{out_dir}/daily").outputMode("append"),
                   f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/daily")


# ---------------------------------------------------------------- incident feeds

def stream_dedupe_incidents(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                            file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Append each incident once; re-deliveries are dropped however late they come.

    The seen incident ids are streaming state kept in RocksDB, so they need
    not fit in the executors' memory.
    """
    rows = read_stream(spark, source, schema, file_glob, files_per_batch)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_until_done(rows.dropDuplicates(["incident_id"]).writeStream.format("parquet")
                       .option("path", f"{out_dir}/clean").outputMode("append"), f"{out_dir}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.parquet(f"{out_dir}/clean")


def stream_hourly_agency_volume(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                                file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Deliveries per agency and hour of delivery time; windows are updated as rows arrive."""
    rows = read_stream(spark, source, schema, file_glob, files_per_batch)
    within_hour = F.make_dt_interval(mins=F.minute("ingested_at"), secs=F.date_part(F.lit("SECOND"), "ingested_at"))
    counts = rows.groupBy((F.col("ingested_at") - within_hour).alias("window_start"), "agency") \
                 .agg(F.count(F.lit(1)).alias("deliveries"))
    table = KeyedTable(spark, f"{out_dir}/windows", StructType.fromDDL(
        "window_start timestamp_ntz, agency string, deliveries bigint"), ["window_start", "agency"])
    sink = keyed_sink(table)
    run_until_done(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint")
    return table.read()


def stream_top_day_periods(spark: SparkSession, source: str, out_dir: str, schema: StructType, k: int = 5,
                           file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The k most frequent shift labels, replaced after every micro-batch.

    Running counts per label are streaming state; each batch's complete
    counts (one row per label) give the new top-k table.
    """
    rows = read_stream(spark, source, schema, file_glob, files_per_batch).where(F.col("shift").isNotNull())
    counts = rows.groupBy(F.col("shift").alias("period")).agg(F.count(F.lit(1)).alias("occurrences"))
    table = VersionedTable(spark, f"{out_dir}/top", StructType.fromDDL("period string, occurrences bigint"))
    sink = versioned_sink(table, lambda stored, batch: top_k(batch, "occurrences", "period", k))
    run_until_done(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{out_dir}/checkpoint")
    return table.read()
