"""Maintaining the current offence report table from daily delivery batches.

Deliveries are cut into batches by the calendar date of ``updated_at`` and
applied in date order as upserts (a later version replaces the stored row;
older or equal versions change nothing). The table is a keyed store that
merges on read: each merge writes only its batch, reads keep the newest
version per report, and periodic compaction folds the batches into a new
base. Its ledger records the applied batch dates and their sizes, so a stopped job resumes
after the last recorded merge and reapplying a batch is harmless.

Because "latest version wins" is associative and commutative, consecutive
pending dates can be merged in one pass: a catch-up run applies every pending
date in one merge (one shuffle) by default, while ``dates_per_merge`` bounds
how many daily batches each merge (one table version) applies.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import newest_first
from blotter.plans.offences import KEY, UPDATED, reports
from blotter.session import job_dir
from blotter.sources import fs
from blotter.sources.store import KeyedTable
from blotter.tables import OFFENCE_REPORTS, table_path


def batch_dates(df: DataFrame) -> dict[dt.date, int]:
    """The delivery dates present, in order, with their rows (one small row per calendar day)."""
    return {r[0]: r[1] for r in df.groupBy(F.to_date(UPDATED).alias("d")).count().orderBy("d").collect()}


def current_table(spark: SparkSession, path: str, schema) -> KeyedTable:
    """The stored current-report table: newest ``updated_at`` per report wins."""
    return KeyedTable(spark, path, schema, [KEY], order=lambda: [newest_first(UPDATED)])


def apply_daily_batches(spark: SparkSession, deliveries: DataFrame, out_dir: str,
                        dates_per_merge: int | None = None, max_merges: int | None = None) -> DataFrame:
    """Apply every not-yet-applied delivery date to the stored table; return the current table.

    The ledger holds each date with the rows it had; a date that has received
    more rows since then is applied again, which changes only what is new.

    ``max_merges`` stops after that many merges, as a stop would.
    """
    table = current_table(spark, out_dir, deliveries.schema)
    applied = table.applied_tags()
    tags = {day: f"{day} {rows} rows" for day, rows in batch_dates(deliveries).items()}
    pending = [day for day, tag in tags.items() if tag not in applied]
    step = dates_per_merge or max(1, len(pending))
    merges = 0
    for start in range(0, len(pending), step):
        if max_merges is not None and merges >= max_merges:
            break
        chunk = pending[start:start + step]
        day = F.to_date(UPDATED)
        batch = deliveries.where(day.between(F.lit(chunk[0]), F.lit(chunk[-1])))
        table.commit(batch, [tags[d] for d in chunk])
        merges += 1
    return table.read()


def table_folder(spark: SparkSession, out_dir: str, inputs: list[str]) -> str:
    """The folder of the stored table that belongs to these input files.

    The table goes on while every file it was built from is still there
    unchanged. When one is gone or rewritten, its rows may be in the table
    and nowhere else, so a new table is started. The files are recorded
    before any of their rows are merged.
    """
    record = f"{out_dir}/_inputs"
    folder, *known = (fs.read_text(spark, record) or "").splitlines() or [""]
    if not folder or not set(known) <= set(inputs):
        folder = f"table-{uuid.uuid4().hex[:16]}"
    fs.touch(spark, record, "\n".join([folder, *inputs]))
    return f"{out_dir}/{folder}"


def merge_offence_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current report table built by applying daily delivery batches, resumable."""
    out = job_dir(spark, "merge_offence_batches", base_dir)
    inputs = fs.file_versions(spark, [table_path(base_dir, OFFENCE_REPORTS)])
    return apply_daily_batches(spark, reports(spark, base_dir), table_folder(spark, out, inputs))
