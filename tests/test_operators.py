import datetime as dt

import pytest
from oracle import spark_rows

from blotter.operators import aggregates, filters, ranking, versions
from blotter.plans import incidents, offences, rates, shifts


def test_top_k_breaks_ties_by_label(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1), ("", 2)], "label string, n long")
    assert spark_rows(ranking.top_k(df, "n", "label", 3)) == [("c", 3), ("", 2), ("a", 2)]


def test_top_k_per_group_numbers_without_gaps(spark):
    df = spark.createDataFrame([("x", "a", 5), ("x", "b", 5), ("x", "c", 1), ("y", "a", 2)], "g string, l string, n long")
    got = spark_rows(ranking.top_k_per_group(df, "g", "n", "l", 2).orderBy("g", "rank"))
    assert got == [("x", "a", 5, 1), ("x", "b", 5, 2), ("y", "a", 2, 1)]


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    one = spark_rows(offences.top_offence_categories(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert spark_rows(offences.top_offence_categories(spark, sf001)) == one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_shares_sum_to_one(spark, sf001):
    rows = spark_rows(offences.hour_of_day_profile(spark, sf001))
    assert abs(sum(r[2] for r in rows) - 1) < 1e-9


def test_empty_input_gives_empty_output(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert aggregates.mean_by(df, "k", "v").count() == 0
    assert ranking.top_k(aggregates.count_by(df, "k"), "count", "k").count() == 0


def test_latest_version_wins_whatever_the_order(spark):
    rows = [(1, dt.datetime(2020, 1, 2), "new"), (1, dt.datetime(2020, 1, 1), "old"),
            (2, dt.datetime(2020, 1, 1), "only"), (1, dt.datetime(2020, 1, 2), "new")]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, v string")
    got = spark_rows(versions.latest_per_key(df, "id", "ts").orderBy("id"))
    assert got == [(1, dt.datetime(2020, 1, 2), "new"), (2, dt.datetime(2020, 1, 1), "only")]


def test_year_range_on_timestamps_reaches_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/offence_reports.parquet")
    plan = filters.filter_year_range(df, "occurred_at", 2017, 2021)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(occurred_at" in plan and "LessThan(occurred_at" in plan


def test_year_range_keeps_both_ends(spark):
    df = spark.createDataFrame([(dt.date(2016, 12, 31),), (dt.date(2017, 1, 1),), (dt.date(2021, 12, 31),),
                                (dt.date(2022, 1, 1),)], "d date")
    assert [r[0].year for r in filters.filter_year_range(df, "d", 2017, 2021).collect()] == [2017, 2021]


def test_numeric_and_header_filters(spark):
    df = spark.createDataFrame([("12.5",), (" 3 ",), ("n/a",), ("",), ("rate",), ("1e5",)], "t string")
    assert [r[0] for r in filters.filter_numeric(df, "t").collect()] == ["12.5", " 3 "]
    lines = spark.createDataFrame([("a,b",), ("x a,b y",), ("1,2",)], "line string")
    assert [r[0] for r in filters.drop_header_lines(lines, "line", "a,b").collect()] == ["1,2"]


@pytest.mark.parametrize("job", [rates.yearly_mean_rate, offences.top_offence_categories_current,
                                 incidents.city_incident_rate, shifts.linked_incident_groups])
def test_plans_have_no_python_udfs(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = offences.hour_of_day_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<report_id:bigint,occurred_at:timestamp_ntz,updated_at:timestamp_ntz>" in plan


def test_share_total_is_a_scalar_subquery_not_a_join(spark, sf001):
    plan = offences.offence_category_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_headed_csv_round_trip_keeps_odd_values(spark, scratch):
    from blotter.sources.sinks import read_headed_csv, read_result_lines, write_headed_csv

    # Made-up categories: a comma, quotes, outer spaces and a tab, an empty text, non-ASCII.
    rows = [("Theft, attempted", 9), ('Say "hi"', 8), ("  padded\t", 7), ("", 6), ("Vandalism – misdemeanor", 5)]
    df = spark.createDataFrame(rows, "category string, occurrences long")
    folder = f"{scratch}/report"
    order = [df.occurrences.desc()]
    write_headed_csv(df, folder, ["CrimeType", "Occurrence"], order, mode="overwrite")
    write_headed_csv(df, folder, ["CrimeType", "Occurrence"], order, mode="overwrite")
    lines = [r[1] for r in read_result_lines(spark, folder).orderBy("line_no").collect()]
    assert lines == ["CrimeType,Occurrence", '"Theft, attempted",9', '"Say ""hi""",8', "  padded\t,7", ",6",
                     "Vandalism – misdemeanor,5"]
    back = spark_rows(read_headed_csv(spark, folder, numeric=["Occurrence"]))
    assert sorted(back) == sorted(rows)


def test_status_transitions_across_and_within_days(spark, scratch):
    # Made-up versions: two on one day, one two days later delivered twice, and a single-version report.
    rows = [(1, dt.datetime(2020, 1, 1, 8), "IC"), (1, dt.datetime(2020, 1, 1, 9), "AO"),
            (1, dt.datetime(2020, 1, 3, 10), "AA"), (1, dt.datetime(2020, 1, 3, 10), "AA"),
            (1, dt.datetime(2020, 1, 3, 23, 59), "AA"), (2, dt.datetime(2020, 1, 2), "IC")]
    spark.createDataFrame(rows, "report_id long, updated_at timestamp_ntz, status string") \
        .write.parquet(f"{scratch}/offence_reports.parquet")
    got = sorted(spark_rows(offences.status_transitions(spark, scratch)))
    assert got == [("AA", "AA", 1), ("AO", "AA", 1), ("IC", "AO", 1)]


def test_result_lines_round_trip_exactly(spark, sf001):
    from blotter.plans import reports

    means = spark_rows(rates.yearly_mean_rate(spark, sf001))
    lines = spark_rows(reports.write_result_lines(spark, sf001))
    assert [year for year, _ in lines] == [year for year, _ in means]
    for (year, line), (_, mean) in zip(lines, means):
        text_year, text_mean = line.split(",")
        assert int(text_year) == year and float(text_mean) == mean and " " not in line and '"' not in line


def test_result_lines_refuse_an_existing_folder(spark, scratch):
    from pyspark.errors import AnalysisException

    from blotter.sources.sinks import format_line, write_lines

    df = spark.createDataFrame([(2017, 1.5), (2018, None)], "year int, mean_rate double")
    write_lines(df, format_line("year", "mean_rate"), f"{scratch}/out", ["year"])
    assert [r[0] for r in spark.read.text(f"{scratch}/out").collect()] == ["2017,1.5", "2018,"]
    with pytest.raises(AnalysisException):
        write_lines(df, format_line("year", "mean_rate"), f"{scratch}/out", ["year"])


def test_reports_resume_after_a_stop(spark, sf001, scratch):
    import os

    from blotter.plans import reports

    whole = sorted(spark_rows(reports.run_reports(spark, sf001, f"{scratch}/whole")))
    out = f"{scratch}/resumed"
    first = spark_rows(reports.run_reports(spark, sf001, out, stop_after=2))
    assert {r[0] for r in first} == {"rates", "offences"}
    # A partial output of the next report, without its success marker, must be redone.
    os.makedirs(f"{out}/cities")
    with open(f"{out}/cities/part-00000-partial.csv", "w") as fh:
        fh.write("City,Occurrence\nHALF,1\n")
    stamp = os.path.getmtime(f"{out}/rates/_SUCCESS")
    resumed = sorted(spark_rows(reports.run_reports(spark, sf001, out)))
    assert resumed == whole
    assert os.path.getmtime(f"{out}/rates/_SUCCESS") == stamp
    for name in ("rates", "offences", "cities", "periods"):
        parts = [f for f in os.listdir(f"{out}/{name}") if f.startswith("part-")]
        assert len(parts) == 1
        with open(f"{out}/{name}/{parts[0]}") as fh:
            assert sum(1 for line in fh if line.startswith(("Year,", "CrimeType,", "City,", "Time,"))) == 1


def test_lines_keep_their_numbers_when_the_split_size_changes(spark, tmp_path):
    from blotter.sources.lines import scan_lines

    # Made-up lines that hold their own number.
    (tmp_path / "feed.txt").write_text("".join(f"{n}\n" for n in range(1, 20_001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        scanned = scan_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        rows = scanned.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 20_000 and all(str(r["line_no"]) == r["line"] for r in rows)


def test_status_steps_of_one_report(spark, tmp_path):
    from blotter.plans.offences import status_transitions

    # Made-up versions: a repeated delivery, an unchanged status, a missing status and a report with one version.
    spark.sql("""SELECT report_id, CAST(updated_at AS timestamp_ntz) AS updated_at, status FROM VALUES
        (1, '2020-01-01 10:00:00', 'open'), (1, '2020-01-01 10:00:00', 'open'), (1, '2020-01-01 12:00:00', 'open'),
        (1, '2020-03-01 00:00:00', NULL), (1, '2020-02-01 00:00:00', 'closed'), (2, '2020-01-01 00:00:00', 'open')
        AS t(report_id, updated_at, status)""").write.parquet(str(tmp_path / "offence_reports.parquet"))
    got = {tuple(r) for r in status_transitions(spark, str(tmp_path)).collect()}
    assert got == {("open", "open", 1), ("open", "closed", 1), ("closed", None, 1)}
