"""The three feeds in one table, and the audit of keywords. Rows are made up where no table is named."""

import datetime as dt

import pytest
from oracle import assert_same, duck_rows, spark_rows

from blotter.functions.parse import strict_date
from blotter.plans import combined, keywords

CASES = [(combined.unified_incidents, combined.UNIFIED_INCIDENTS_SQL), (combined.feed_category_mix, combined.FEED_CATEGORY_MIX_SQL),
         (keywords.keyword_match_audit, keywords.KEYWORD_MATCH_AUDIT_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    want = duck_rows(base, sql)
    assert want
    assert_same(spark_rows(job(spark, base)), want)


def test_only_exact_valid_dates_are_read(spark):
    texts = {"2020/02/29": dt.date(2020, 2, 29), "2020-02-29": dt.date(2020, 2, 29), "02/29/2020": dt.date(2020, 2, 29), "2019/02/29": None,
             "13/01/2020": None, "01/02/20": None, "2020/2/9": None, "2020/02-09": None, "2020.0/03/04": None, "": None, None: None,
             " 2020/02/09": None, "2020/02/09\n": None, "unknown": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_date("t"))
    assert dict(spark_rows(rows)) == texts


def test_shares_tell_none_in_the_category_from_no_data(spark):
    day = dt.date(2020, 5, 1)
    rows = [("offences", day, "a"), ("offences", day, "a"), ("offences", day, "b"), ("places", day, "b"), ("places", None, "a"),
            ("periods", day.replace(year=2021), "a"), ("periods", day, None)]
    mix = combined.category_mix(spark.createDataFrame(rows, "source string, day date, category string"))
    assert sorted(spark_rows(mix)) == [(2020, "a", 2, 2 / 3, 0.0, None), (2020, "b", 2, 1 / 3, 1.0, None), (2021, "a", 1, None, None, 1.0)]


def test_keywords_are_credited_to_the_words_they_stand_in(spark):
    texts = ["White collar", "WHITE van, white door", "theft by white van", "assaulted; sexual-assault", "nothing", None]
    found = keywords.keyword_hits(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    assert sorted(spark_rows(found.select("keyword", "word", "reports", "decided"))) == [
        ("assault", "assault", 1, 1), ("assault", "assaulted", 1, 1), ("hit", "white", 3, 2), ("sex", "sexual", 1, 1), ("theft", "theft", 1, 1)]
