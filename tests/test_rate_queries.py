import pytest
from oracle import assert_same, duck_rows, spark_rows

from blotter.plans import rates as r

CASES = [
    ("yearly_mean_rate", r.yearly_mean_rate, r.YEARLY_MEAN_RATE_SQL, True),
    ("yearly_rate_sum_count", r.yearly_rate_sum_count, r.YEARLY_RATE_SUM_COUNT_SQL, False),
    ("yearly_rate_shares", r.yearly_rate_shares, r.YEARLY_RATE_SHARES_SQL, True),
    ("typed_area_rates", r.typed_area_rates, r.TYPED_AREA_RATES_SQL, False),
    ("latest_area_rates", r.latest_area_rates, r.LATEST_AREA_RATES_SQL, False),
    ("yearly_mean_rate_latest", r.yearly_mean_rate_latest, r.YEARLY_MEAN_RATE_LATEST_SQL, True),
    ("rate_component_check", r.rate_component_check, r.RATE_COMPONENT_CHECK_SQL, False),
    ("rate_trend_by_area", r.rate_trend_by_area, r.RATE_TREND_BY_AREA_SQL, False),
    ("rolling_three_year_rate", r.rolling_three_year_rate, r.ROLLING_THREE_YEAR_RATE_SQL, False),
    ("area_rank_by_year", r.area_rank_by_year, r.AREA_RANK_BY_YEAR_SQL, False),
    ("violent_share_by_year", r.violent_share_by_year, r.VIOLENT_SHARE_BY_YEAR_SQL, False),
    ("fill_missing_rates", r.fill_missing_rates, r.FILL_MISSING_RATES_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, ordered):
    base = request.getfixturevalue(folder)
    got = spark_rows(job(spark, base))
    want = duck_rows(base, sql)
    assert want, "reference result is empty"
    assert_same(got, want, ordered)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_forecast_matches_least_squares(spark, request, folder):
    import numpy as np

    base = request.getfixturevalue(folder)
    series = {}
    for area, year, rate in duck_rows(base, f"SELECT area, year, crime_rate FROM {r.LATEST_SQL} "
                                            "WHERE crime_rate IS NOT NULL"):
        series.setdefault(area, []).append((year, rate))
    got = {row[0]: row for row in spark_rows(r.rate_forecast_next_year(spark, base))}
    assert got.keys() == series.keys()
    for area, points in series.items():
        points.sort()
        years = np.array([p[0] for p in points], dtype=float)
        rates = np.array([p[1] for p in points])
        _, used, last_year, last_rate, next_year, _, forecast = got[area]
        assert used == len(points) and last_year == points[-1][0] and last_rate == points[-1][1]
        assert next_year == points[-1][0] + 1
        if len(points) == 1 or np.ptp(years) == 0:
            want = rates[-1] if len(points) == 1 else rates.mean()
        else:
            slope, intercept = np.polyfit(years, rates, 1)
            want = intercept + slope * next_year
        assert abs(forecast - want) <= 1e-6 * max(1.0, abs(want)), (area, forecast, want)
