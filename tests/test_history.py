"""Versions of reports over time. Rows are made up where no table is named."""

import datetime as dt
import random
import statistics

import pytest
from oracle import assert_same, duck_rows, spark_rows
from pyspark.sql import functions as F

from blotter.operators.quantiles import exact_median
from blotter.plans import history, offences


def _day(n, hour=0):
    return dt.datetime(2020, 1, n, hour)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("job,sql", [(history.offence_report_history, history.OFFENCE_REPORT_HISTORY_SQL),
                                     (history.clearance_time_by_category, history.CLEARANCE_TIME_BY_CATEGORY_SQL)],
                         ids=["offence_report_history", "clearance_time_by_category"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    want = duck_rows(base, sql)
    assert want
    assert_same(spark_rows(job(spark, base)), want)


def test_open_versions_are_the_current_reports(spark, odd):
    versions = history.offence_report_history(spark, odd)
    latest = versions.where("valid_to IS NULL").drop("version", "valid_to")
    assert_same(spark_rows(latest), spark_rows(offences.current_offence_reports(spark, odd)))


def test_periods_touch_without_overlap(spark):
    rows = [(1, _day(3), "b"), (1, _day(1), "a"), (1, _day(3), "b"), (1, _day(7), "b"), (2, _day(5), "x")]
    versions = history.with_validity(spark.createDataFrame(rows, "id long, updated timestamp_ntz, text string"), "id", "updated")
    assert sorted(spark_rows(versions.select("id", "version", "updated", "valid_to")), key=lambda r: r[:2]) == [
        (1, 1, _day(1), _day(3)), (1, 2, _day(3), _day(7)), (1, 3, _day(7), None), (2, 1, _day(5), None)]

    def valid(day):
        return sorted(spark_rows(history.as_of(versions, F.lit(_day(day)), "updated").select("id", "version")))
    assert [valid(1), valid(2), valid(3), valid(9)] == [[(1, 1)], [(1, 1)], [(1, 2)], [(1, 3), (2, 1)]]


def test_clearance_counts_the_first_change_only(spark, scratch):
    rows = [
        (1, "theft", "IC", _day(1)), (1, "theft", "AA", _day(3)), (1, "theft", "IC", _day(5)), (1, "theft", "CC", _day(9)),
        (2, "theft", "IC", _day(1)), (2, "theft", "IC", _day(2)), (2, "theft", "AO", _day(2, 12)), (2, "theft", "AO", _day(2, 12)),
        (3, "theft", "IC", _day(1)),
        (4, "theft", "AA", _day(1)), (4, "theft", "IC", _day(2)), (4, "theft", "CC", _day(3)),
        (5, "theft", "IC", _day(1)), (5, None, "CC", _day(2)),
        (6, None, "IC", _day(1)), (6, "Vandalism", "IC", _day(2)),
    ]
    spark.createDataFrame(rows, "report_id long, description string, status string, updated_at timestamp_ntz") \
        .write.parquet(f"{scratch}/offence_reports.parquet")
    assert sorted(spark_rows(history.clearance_time_by_category(spark, scratch))) == [
        ("Larceny", 3, 2, 2 / 3, 1.75), ("Vandalism", 1, 0, 0.0, None)]


def test_median_matches_python(spark):
    rng = random.Random(3)
    groups = {f"g{n}": [rng.choice([rng.randrange(-50, 5000), 7]) for _ in range(n)] for n in (1, 2, 3, 8, 101, 500)}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("g1", None), ("empty", None)]
    for width in (1, 10, 10_000):
        got = dict(spark_rows(exact_median(spark.createDataFrame(rows, "g string, v long"), "g", "v", width)))
        assert got == {g: float(statistics.median(values)) for g, values in groups.items()}
