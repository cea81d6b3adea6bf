import datetime as dt

from pyspark.sql import functions as F

from blotter.functions.parse import parse_decimal, parse_int, valid_slash_date, year_before, year_third_slash_part
from blotter.functions.text import folded_key, normalize_description, trim_control
from blotter.functions.timecols import epoch_micros, micros_between


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_int_accepts_numerals_only(spark):
    values = ["2017", " 2018", "02017", "+5", "-3", "\t7\n", "2019.0", "FY2019", "", None, "1e3", "99999999999"]
    assert _one(spark, parse_int(F.col("v")), values) == [2017, 2018, 2017, 5, -3, 7, None, None, None, None, None,
                                                         None]
    assert _one(spark, parse_int(F.col("v"), "bigint"), ["99999999999"]) == [99999999999]


def test_parse_decimal_is_finite_decimal_text(spark):
    values = ["10.5", " 3", "-0.25", ".5", "7.", "n/a", "", None, "NaN", "Infinity", "1e5", "1,5"]
    assert _one(spark, parse_decimal(F.col("v")), values) == [10.5, 3.0, -0.25, 0.5, 7.0, None, None, None, None,
                                                             None, None, None]


def test_year_extractors(spark):
    assert _one(spark, year_before(F.col("v"), "/"), ["2019/03/04", "2020", " 2021/1/1", "03/04/2019", None]) == \
        [2019, 2020, 2021, 3, None]
    assert _one(spark, year_third_slash_part(F.col("v")),
                ["01/02/2021 10:00", "6/7/21", "6/7/2021", "2021-01-02", "", None, "1/2/ 2020 x"]) == \
        [2021, 21, 2021, None, None, None, None]


def test_valid_slash_date(spark):
    got = _one(spark, valid_slash_date(F.col("v")), ["2019/02/28 01:00:00 AM", "2019/02/30", "2019/2/3", "01/02/2019"])
    assert got == [dt.date(2019, 2, 28), None, None, None]


def test_text_keys(spark):
    # Made-up labels with padding, tabs, a no-break space and mixed case.
    assert _one(spark, trim_control(F.col("v")), [" EASTPORT\t", "\r\nx y\x00", " a"]) == \
        ["EASTPORT", "x y", " a"]
    assert _one(spark, folded_key(F.col("v")), [" quillford ", "Quillford"]) == ["QUILLFORD", "QUILLFORD"]
    assert _one(spark, normalize_description(F.col("v")),
                ["  Theft\tFrom   Vehicle ", "Vandalism – Felony", "　x y"]) == \
        ["theft from vehicle", "vandalism – felony", "x y"]


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    rows = [(dt.datetime(2021, 3, 14, 1, 30), dt.datetime(2021, 3, 14, 3, 30)),
            (dt.datetime(2021, 11, 7, 0, 59, 59, 500000), dt.datetime(2021, 11, 7, 1, 59, 59, 500000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(micros_between("a", "b")).collect()]
        epoch = [r[0] for r in df.select(epoch_micros("a")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [2 * 3600 * 1_000_000, 3600 * 1_000_000]
    assert epoch == [int((r[0] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) for r in rows]
