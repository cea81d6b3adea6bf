import csv

import pytest
from oracle import assert_same, duck_rows, spark_rows

from blotter.functions.classify import DEFAULT_RULES
from blotter.plans import feeds as f

CASES = [
    ("project_feed_fields", f.project_feed_fields, f.PROJECT_FEED_FIELDS_SQL, False),
    ("validate_feed_lines", f.validate_feed_lines, f.VALIDATE_FEED_LINES_SQL, False),
    ("feed_quality_summary", f.feed_quality_summary, f.FEED_QUALITY_SUMMARY_SQL, False),
    ("drop_repeated_headers", f.drop_repeated_headers, f.DROP_REPEATED_HEADERS_SQL, False),
    ("yearly_mean_rate_report", f.yearly_mean_rate_report, f.YEARLY_MEAN_RATE_REPORT_SQL, True),
    ("top_offence_categories_report", f.top_offence_categories_report, f.TOP_OFFENCE_CATEGORIES_REPORT_SQL, True),
    ("top_cities_report", f.top_cities_report, f.TOP_CITIES_REPORT_SQL, True),
    ("top_day_periods_report", f.top_day_periods_report, f.TOP_DAY_PERIODS_REPORT_SQL, True),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, ordered):
    base = request.getfixturevalue(folder)
    got = spark_rows(job(spark, base))
    want = duck_rows(base, sql)
    assert want, "reference result is empty"
    assert_same(got, want, ordered)


def _num(text, kind):
    if text is None:
        return None
    try:
        return kind(text.strip())
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_parse_offence_lines_matches_python_csv(spark, request, folder):
    base = request.getfixturevalue(folder)
    lines = duck_rows(base, "SELECT line_id, line FROM report_lines WHERE feed = 'offences'")
    want = []
    for line_id, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        if fields[0] == "report_id" or len(fields) < 7:
            continue
        cell = [x if x != "" else None for x in fields] + [None] * 9
        want.append((line_id, _num(cell[0], int), *cell[1:7], _num(cell[7], float), _num(cell[8], float)))
    got = spark_rows(f.parse_offence_lines(spark, base))
    assert want
    assert_same(got, want)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_quoted_top_categories_match_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = spark_rows(f.parse_offence_lines(spark, base))
    counts = {}
    for r in rows:
        desc, date = r[2], r[7]
        if desc is None or date is None:
            continue
        head = date.split("/")[0].strip()
        if not head.lstrip("+-").isdigit() or not (2017 <= int(head) <= 2022):
            continue
        low = desc.lower()
        cat = next((c for kws, c in DEFAULT_RULES if any(k in low for k in kws)), low)
        counts[cat] = counts.get(cat, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert_same(spark_rows(f.top_offence_categories_quoted(spark, base)), want, ordered=True)
