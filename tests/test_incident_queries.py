import pytest
from oracle import assert_same, duck_rows, spark_rows

from blotter.plans import incidents as i
from blotter.plans import shifts as s

CASES = [
    ("top_cities", i.top_cities, i.TOP_CITIES_SQL, True),
    ("dedupe_incident_reports", i.dedupe_incident_reports, i.DEDUPE_INCIDENT_REPORTS_SQL, False),
    ("city_counts_by_year", i.city_counts_by_year, i.CITY_COUNTS_BY_YEAR_SQL, False),
    ("city_incident_rate", i.city_incident_rate, i.CITY_INCIDENT_RATE_SQL, False),
    ("unmatched_city_names", i.unmatched_city_names, i.UNMATCHED_CITY_NAMES_SQL, False),
    ("top_cities_per_county", i.top_cities_per_county, i.TOP_CITIES_PER_COUNTY_SQL, False),
    ("class_share_by_agency", i.class_share_by_agency, i.CLASS_SHARE_BY_AGENCY_SQL, False),
    ("top_day_periods", s.top_day_periods, s.TOP_DAY_PERIODS_SQL, True),
    ("top_day_periods_in_year", s.top_day_periods_in_year, s.TOP_DAY_PERIODS_IN_YEAR_SQL, True),
    ("dedupe_shift_incidents", s.dedupe_shift_incidents, s.DEDUPE_SHIFT_INCIDENTS_SQL, False),
    ("period_counts_by_year", s.period_counts_by_year, s.PERIOD_COUNTS_BY_YEAR_SQL, False),
    ("shift_label_vs_clock", s.shift_label_vs_clock, s.SHIFT_LABEL_VS_CLOCK_SQL, False),
    ("method_share_by_offense", s.method_share_by_offense, s.METHOD_SHARE_BY_OFFENSE_SQL, False),
    ("repeat_blocks", s.repeat_blocks, s.REPEAT_BLOCKS_SQL, True),
    ("ward_year_counts", s.ward_year_counts, s.WARD_YEAR_COUNTS_SQL, False),
    ("incident_duration_by_offense", s.incident_duration_by_offense, s.INCIDENT_DURATION_BY_OFFENSE_SQL, False),
    ("incident_victims_by_city", i.incident_victims_by_city, i.INCIDENT_VICTIMS_BY_CITY_SQL, False),
    ("agency_response_lag", i.agency_response_lag, i.AGENCY_RESPONSE_LAG_SQL, False),
    ("shift_offense_hours", s.shift_offense_hours, s.SHIFT_OFFENSE_HOURS_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, ordered):
    base = request.getfixturevalue(folder)
    got = spark_rows(job(spark, base))
    want = duck_rows(base, sql)
    assert want, "reference result is empty"
    assert_same(got, want, ordered)
