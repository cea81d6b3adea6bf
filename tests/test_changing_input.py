"""Jobs over folder tables, topped-up deliveries, changed input and other time zones. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.fields import split_csv, strip_one_cr, unquote
from blotter.plans import merges


@pytest.fixture()
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_quoted_fields_are_split_and_unquoted(spark):
    long = 'x,""y""' * 20_000
    row = spark.createDataFrame([(f'1,"{long}",end',)], "line string").select(split_csv("line").alias("f")) \
        .select(F.size("f"), unquote(F.col("f")[1])).first()
    assert row[0] == 3 and row[1] == long.replace('""', '"')


def test_only_one_carriage_return_is_dropped(spark):
    assert spark.createDataFrame([("abc\r\r",)], "line string").select(strip_one_cr("line")).first()[0] == "abc\r"


def test_rows_added_to_an_applied_date_are_merged(spark, scratch):
    def delivered(*ids):
        return spark.createDataFrame([(n, dt.datetime(2020, 1, 1, 5)) for n in ids], "report_id long, updated_at timestamp_ntz")

    assert merges.apply_daily_batches(spark, delivered(1), f"{scratch}/t").count() == 1
    assert merges.apply_daily_batches(spark, delivered(1, 2, 3), f"{scratch}/t").count() == 3
