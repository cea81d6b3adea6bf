"""Weekly counts, spikes and forecasts. Rows are made up where no table is named."""

import datetime as dt

import pytest
from oracle import assert_same, duck_rows, spark_rows
from pyspark.sql import functions as F

from blotter.operators.calendar import weekly_counts
from blotter.plans import weekly

MONDAY = dt.datetime(2020, 1, 6)


def _events(spark, counts):
    """Events of each area on the Thursdays of consecutive weeks."""
    rows = [(area, MONDAY + dt.timedelta(weeks=week, days=3)) for area, weeks in counts.items()
            for week, n in enumerate(weeks) for _ in range(n)]
    return spark.createDataFrame(rows, "area string, at timestamp_ntz")


def _spikes(spark, counts):
    return {(r.area, (r.week_start - MONDAY.date()).days // 7): r
            for r in weekly.spikes(weekly_counts(_events(spark, counts), "area", "at", "n"), "area", "n").collect()}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_spikes_match_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = duck_rows(base, weekly.WEEKLY_SPIKE_ALERTS_SQL)
    assert want
    assert_same(spark_rows(weekly.weekly_spike_alerts(spark, base)), want)


def test_calendar_has_every_week_of_every_area(spark):
    events = _events(spark, {"a": [2, 0, 0, 1], "b": [0, 1]}).union(spark.createDataFrame([("c", None)], "area string, at timestamp_ntz"))
    got = {(r.area, (r.week_start - MONDAY.date()).days // 7): r.n for r in weekly_counts(events, "area", "at", "n").collect()}
    assert got == {("a", 0): 2, ("a", 1): 0, ("a", 2): 0, ("a", 3): 1, ("b", 0): 0, ("b", 1): 1, ("b", 2): 0, ("b", 3): 0}


def test_a_count_at_the_limit_is_no_spike(spark):
    # Mean 2 and deviation 1 before week 8, so the limit is exactly 5.
    found = _spikes(spark, {"at limit": [1, 3, 1, 3, 1, 3, 1, 3, 5], "above": [1, 3, 1, 3, 1, 3, 1, 3, 6]})
    assert list(found) == [("above", 8)]
    row = found["above", 8]
    assert (row.n, row.baseline_mean, row.baseline_deviation) == (6, 2.0, 1.0)


def test_flat_baseline_and_untested_first_weeks(spark):
    found = _spikes(spark, {"flat": [1] * 8 + [1, 2], "early": [0, 0, 0, 0, 0, 0, 0, 9], "quiet": [0] * 9 + [1]})
    assert sorted(found) == [("flat", 9), ("quiet", 9)]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_forecast_error_stays_near_that_of_the_yearly_mean(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = spark_rows(weekly.weekly_area_forecast(spark, base))
    means = dict(duck_rows(base, f"""
WITH o AS (SELECT area_name, CAST(occurred_at AS DATE) AS day FROM {weekly.q.CURRENT_OFFENCES} WHERE occurred_at IS NOT NULL),
l AS (SELECT CAST(date_trunc('week', MAX(day) + 1) AS DATE) - 7 AS last FROM o)
SELECT area_name, COUNT(*) FILTER (day >= last - 7 * 59 AND day < last - 7 * 7) / 52 FROM o, l GROUP BY 1"""))
    tested = [r for r in got if r[2] is not None]
    assert len(tested) == 8 * len(means) and len(got) == 12 * len(means) and all(r[3] >= 0 for r in got)
    assert sum((r[3] - r[2]) ** 2 for r in tested) <= 1.1 * sum((means[r[0]] - r[2]) ** 2 for r in tested)


def test_tested_weeks_are_forecast_without_seeing_them(spark):
    def forecast(last_weeks):
        counts = {"a": [3, 5, 4, 6] * 30 + last_weeks, "b": [1] * 128}
        rows = weekly.weekly_forecast(_events(spark, counts), "area", "at").orderBy("area", "week_start").collect()
        return [r.forecast for r in rows if r.actual is not None], [r.forecast for r in rows if r.actual is None]
    quiet, busy = forecast([1] * 8), forecast([40] * 8)
    assert quiet[0] == busy[0] and quiet[1][0] < busy[1][0]


def test_forecast_stops_at_the_last_whole_week(spark):
    # The last event is on a Thursday, so its week is not whole.
    rows = weekly.weekly_forecast(_events(spark, {"a": [2] * 20}), "area", "at").agg(
        F.max(F.when(F.col("actual").isNotNull(), F.col("week_start"))), F.max("week_start"), F.count("*")).first()
    assert rows[0] == (MONDAY + dt.timedelta(weeks=18)).date() and rows[1] == (MONDAY + dt.timedelta(weeks=22)).date() and rows[2] == 12


def test_no_events_give_no_rows(spark):
    events = spark.createDataFrame([], "area string, at timestamp_ntz")
    assert weekly.weekly_forecast(events, "area", "at").count() == 0
    assert weekly.spikes(weekly_counts(events, "area", "at", "n"), "area", "n").count() == 0
