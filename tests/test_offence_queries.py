import pytest
from oracle import assert_same, duck_rows, spark_rows

from blotter.plans import offences as o

CASES = [
    ("classify_offences", o.classify_offences, o.CLASSIFY_OFFENCES_SQL, False),
    ("top_offence_categories", o.top_offence_categories, o.TOP_OFFENCE_CATEGORIES_SQL, True),
    ("top_offence_categories_current", o.top_offence_categories_current, o.TOP_OFFENCE_CATEGORIES_CURRENT_SQL, True),
    ("current_offence_reports", o.current_offence_reports, o.CURRENT_OFFENCE_REPORTS_SQL, False),
    ("offence_category_counts", o.offence_category_counts, o.OFFENCE_CATEGORY_COUNTS_SQL, False),
    ("weapon_by_category", o.weapon_by_category, o.WEAPON_BY_CATEGORY_SQL, False),
    ("unclassified_descriptions", o.unclassified_descriptions, o.UNCLASSIFIED_DESCRIPTIONS_SQL, False),
    ("category_counts_by_year", o.category_counts_by_year, o.CATEGORY_COUNTS_BY_YEAR_SQL, False),
    ("top_categories_per_area", o.top_categories_per_area, o.TOP_CATEGORIES_PER_AREA_SQL, False),
    ("monthly_category_counts", o.monthly_category_counts, o.MONTHLY_CATEGORY_COUNTS_SQL, False),
    ("hour_of_day_profile", o.hour_of_day_profile, o.HOUR_OF_DAY_PROFILE_SQL, False),
    ("grid_hotspots", o.grid_hotspots, o.GRID_HOTSPOTS_SQL, True),
    ("open_share_by_area", o.open_share_by_area, o.OPEN_SHARE_BY_AREA_SQL, False),
    ("area_year_counts", o.area_year_counts, o.AREA_YEAR_COUNTS_SQL, False),
    ("area_row_counts", o.area_row_counts, o.AREA_ROW_COUNTS_SQL, False),
    ("reporting_delay_by_category", o.reporting_delay_by_category, o.REPORTING_DELAY_BY_CATEGORY_SQL, False),
    ("victim_age_bands", o.victim_age_bands, o.VICTIM_AGE_BANDS_SQL, False),
    ("mo_code_frequencies", o.mo_code_frequencies, o.MO_CODE_FREQUENCIES_SQL, False),
    ("mo_code_pairs", o.mo_code_pairs, o.MO_CODE_PAIRS_SQL, False),
    ("status_transitions", o.status_transitions, o.STATUS_TRANSITIONS_SQL, False),
    ("description_variants", o.description_variants, o.DESCRIPTION_VARIANTS_SQL, False),
    ("district_category_counts", o.district_category_counts, o.DISTRICT_CATEGORY_COUNTS_SQL, False),
    ("victim_sex_by_category", o.victim_sex_by_category, o.VICTIM_SEX_BY_CATEGORY_SQL, False),
    ("premise_repeat_offences", o.premise_repeat_offences, o.PREMISE_REPEAT_OFFENCES_SQL, False),
    ("weapon_trend_by_year", o.weapon_trend_by_year, o.WEAPON_TREND_BY_YEAR_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, ordered):
    base = request.getfixturevalue(folder)
    got = spark_rows(job(spark, base))
    want = duck_rows(base, sql)
    assert want, "reference result is empty"
    assert_same(got, want, ordered)
