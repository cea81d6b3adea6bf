import glob
import os
import shutil

import pytest
from oracle import assert_same, duck_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.plans import merges
from blotter.plans.shifts import TOP_DAY_PERIODS_SQL
from blotter.plans.sqltext import CURRENT_OFFENCES, DISTINCT_INCIDENTS, classify
from blotter.streaming import jobs
from blotter.streaming.ingest import ingest_feed_files


def staged_files(spark, base, table, scratch, parts, order):
    """The table cut into ``parts`` single-file chunks in the given row order."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    files = []
    for i in range(1, parts + 1):
        out = f"{scratch}/staging/{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        files += sorted(glob.glob(f"{out}/*.parquet"))
    return df.schema, files


def land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(files):
        shutil.copy(path, os.path.join(landing, f"delivery-{os.path.basename(os.path.dirname(path))}-{i}.parquet"))


def run_with_restart(spark, base, table, scratch, job, order, parts=4, **kwargs):
    """Stream the first half of the files, stop, land the rest, resume, then rerun with nothing new."""
    schema, files = staged_files(spark, base, table, scratch, parts, order)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(files[: parts // 2], landing)
    job(spark, landing, out, schema, files_per_batch=1, **kwargs)
    land(files[parts // 2:], landing)
    job(spark, landing, out, schema, files_per_batch=1, **kwargs)
    return job(spark, landing, out, schema, files_per_batch=1, **kwargs)


def test_category_counts_survive_restart(spark, sf001, scratch):
    got = run_with_restart(spark, sf001, "offence_reports", scratch, jobs.stream_category_counts,
                           [F.col("updated_at"), F.col("report_id")])
    want = duck_rows(sf001, f"""SELECT {classify('description')}, COUNT(*) FROM offence_reports
        WHERE description IS NOT NULL GROUP BY 1""")
    assert_same(spark_rows(got), want)


def test_current_reports_ignore_late_older_versions(spark, sf001, scratch):
    # Newest versions are delivered first, so every older version arrives late.
    got = run_with_restart(spark, sf001, "offence_reports", scratch, jobs.stream_current_reports,
                           [F.col("updated_at").desc(), F.col("report_id")])
    assert_same(spark_rows(got), duck_rows(sf001, f"SELECT * FROM {CURRENT_OFFENCES}"))


def test_dedupe_incidents_appends_each_once(spark, sf001, scratch):
    got = run_with_restart(spark, sf001, "incident_reports", scratch, jobs.stream_dedupe_incidents,
                           [F.col("ingested_at"), F.col("incident_id")])
    assert_same(spark_rows(got), duck_rows(sf001, f"SELECT * FROM {DISTINCT_INCIDENTS}"))


def test_top_day_periods_after_restart(spark, sf001, scratch):
    got = run_with_restart(spark, sf001, "shift_incidents", scratch, jobs.stream_top_day_periods,
                           [F.col("ingested_at"), F.col("ccn")])
    assert_same(spark_rows(got.orderBy(F.desc("occurrences"), "period")), duck_rows(sf001, TOP_DAY_PERIODS_SQL),
                ordered=True)


def test_late_arrivals_written_once(spark, sf001, scratch):
    got = run_with_restart(spark, sf001, "offence_reports", scratch, jobs.stream_late_arrivals,
                           [F.col("updated_at"), F.col("report_id")])
    want = duck_rows(sf001, """SELECT report_id, occurred_at, updated_at, area_name,
        CAST(floor(date_diff('microsecond', occurred_at, updated_at) / 86400000000) AS INTEGER)
        FROM offence_reports WHERE occurred_at IS NOT NULL
        AND date_diff('microsecond', occurred_at, updated_at) > 30 * 86400000000""")
    assert want
    assert_same(spark_rows(got), want)


def test_hourly_agency_volume_after_restart(spark, sf001, scratch):
    got = run_with_restart(spark, sf001, "incident_reports", scratch, jobs.stream_hourly_agency_volume,
                           [F.col("incident_id")])
    want = duck_rows(sf001, """SELECT date_trunc('hour', ingested_at), agency, COUNT(*) FROM incident_reports
        GROUP BY 1, 2""")
    assert_same(spark_rows(got), want)


def test_daily_counts_drop_only_late_rows(spark, sf001, scratch):
    got = run_with_restart(spark, sf001, "offence_reports", scratch, jobs.stream_daily_counts,
                           [F.col("occurred_at"), F.col("report_id")])
    exact = dict(duck_rows(sf001, """SELECT CAST(occurred_at AS DATE), COUNT(*) FROM offence_reports
        WHERE occurred_at IS NOT NULL GROUP BY 1"""))
    rows = spark_rows(got)
    assert rows
    # In occurrence order nothing is late, so every emitted day is complete.
    for day, n in rows:
        assert exact[day] == n


def test_merge_batches_resumes_and_is_idempotent(spark, sf001, scratch):
    deliveries = spark.read.parquet(f"{sf001}/offence_reports.parquet")
    out = f"{scratch}/merge"
    merges.apply_daily_batches(spark, deliveries, out, dates_per_merge=500, max_merges=2)
    merges.apply_daily_batches(spark, deliveries, out, dates_per_merge=500)
    final = merges.apply_daily_batches(spark, deliveries, out, dates_per_merge=500)
    want = duck_rows(sf001, f"SELECT * FROM {CURRENT_OFFENCES}")
    assert_same(spark_rows(final), want)


def test_merge_never_lets_older_versions_win(spark, sf001, scratch):
    deliveries = spark.read.parquet(f"{sf001}/offence_reports.parquet")
    out = f"{scratch}/merge-reapply"
    merges.apply_daily_batches(spark, deliveries, out)
    table = merges.current_table(spark, out, deliveries.schema)
    # Reapplying an old batch (the first day's rows) as a new merge changes nothing.
    first_day = deliveries.where(F.to_date("updated_at") == F.lit(min(merges.batch_dates(deliveries))))
    table.commit(first_day, ["replay"])
    assert_same(spark_rows(table.read()), duck_rows(sf001, f"SELECT * FROM {CURRENT_OFFENCES}"))


def _write_feed_file(folder, name, lines):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_ingest_reads_each_file_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    # Made-up feed files: a header, CRLF endings, an empty line, a short line and a bad year.
    _write_feed_file(landing, "rates_a.csv", ["2019,Northfield,10.5,2,8.5\r", "", "2019,Eastport", "FY19,X,1,1,1"])
    _write_feed_file(landing, "periods_a.csv", ["ccn,offense,method,block,report_date,shift,ward,district",
                                                "1,THEFT,OTHERS,100 BLOCK,2016-05-01,DAY,1,1D\r"])
    ingest_feed_files(spark, landing, out, files_per_batch=1)
    _write_feed_file(landing, "places_b.csv", ["1,a,b,01/02/2021 10:00,e,f,g,h,i, QUILLFORD"])
    # The same name landing again with other content is not ingested again.
    _write_feed_file(landing, "rates_a.csv", ["2020,Other,1,1,1"])
    got = spark_rows(ingest_feed_files(spark, landing, out, files_per_batch=1))
    assert sorted(got) == sorted([
        ("rates_a.csv", 1, "rates", "2019,Northfield,10.5,2,8.5"),
        ("periods_a.csv", 2, "periods", "1,THEFT,OTHERS,100 BLOCK,2016-05-01,DAY,1,1D"),
        ("places_b.csv", 1, "places", "1,a,b,01/02/2021 10:00,e,f,g,h,i, QUILLFORD"),
    ])
    reasons = spark_rows(spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "reason"))
    assert sorted(reasons) == sorted([("rates_a.csv", 2, "empty"), ("rates_a.csv", 3, "short"),
                                      ("rates_a.csv", 4, "bad_date"), ("periods_a.csv", 1, "header")])


@pytest.mark.parametrize("lines_per_file", [5000])
def test_scan_numbers_lines_across_splits(spark, scratch, lines_per_file):
    from blotter.sources.lines import scan_lines

    folder = f"{scratch}/big"
    os.makedirs(folder)
    _write_feed_file(folder, "one.csv", [f"{i},{'x' * (i % 50)}" + ("\r" if i % 7 == 0 else "")
                                         for i in range(1, lines_per_file + 1)])
    _write_feed_file(folder, "two.csv", ["", "a", ""])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = scan_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = spark_rows(df)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [("one.csv", i, f"{i},{'x' * (i % 50)}") for i in range(1, lines_per_file + 1)]
    want += [("two.csv", 1, ""), ("two.csv", 2, "a"), ("two.csv", 3, "")]
    assert sorted(got) == sorted(want)


def test_daily_counts_drop_rows_after_the_lateness_allowance(spark, scratch):
    import datetime as dt

    from pyspark.sql.types import StructType

    ddl = "report_id long, occurred_at timestamp_ntz, updated_at timestamp_ntz"
    schema = StructType.fromDDL(ddl)
    d = dt.datetime
    # Made-up deliveries. The first file moves event time to Jan 20 (watermark Jan 13).
    first = [(1, d(2021, 1, 1, 10), d(2021, 1, 2)), (2, d(2021, 1, 1, 11), d(2021, 1, 2)),
             (3, d(2021, 1, 12, 9), d(2021, 1, 13)), (4, d(2021, 1, 20, 8), d(2021, 1, 21))]
    # The second: Jan 2 is behind the watermark (dropped), Jan 14 is within the allowance (counted),
    # and Jan 30 moves the watermark past Jan 14 and Jan 20 so both days are emitted.
    second = [(5, d(2021, 1, 2, 12), d(2021, 1, 22)), (6, d(2021, 1, 14, 12), d(2021, 1, 22)),
              (7, d(2021, 1, 30, 12), d(2021, 1, 31))]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    for name, rows in (("a", first), ("b", second)):
        staged = f"{scratch}/staged-{name}"
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(staged)
        shutil.copy(glob.glob(f"{staged}/*.parquet")[0], f"{landing}/{name}.parquet")
        result = jobs.stream_daily_counts(spark, landing, out, schema, files_per_batch=1)
    got = sorted(spark_rows(result))
    assert (dt.date(2021, 1, 1), 2) in got and (dt.date(2021, 1, 12), 1) in got
    assert (dt.date(2021, 1, 14), 1) in got and (dt.date(2021, 1, 20), 1) in got
    assert all(day != dt.date(2021, 1, 2) for day, _ in got)
