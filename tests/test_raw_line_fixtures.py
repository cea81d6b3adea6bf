"""The four feed analyses on small hand-written feed files with odd lines.

Every line below is made up for the test: headers, quoted commas, short
lines, month-first dates, two-digit years, padded labels and bad numbers.
"""

import os

from oracle import spark_rows

from blotter.functions.classify import classify
from blotter.plans import feeds
from blotter.sources.delimited import scan_delimited
from blotter.sources.lines import scan_lines


def _lines(spark, scratch, name, rows):
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    with open(os.path.join(folder, name + ".csv"), "w", newline="") as fh:
        for copies, line in rows:
            fh.write((line + "\n") * copies)
    return scan_lines(spark, folder)


RATES = [(1, "year,area,rate,a,b"), (1, "2016,Northfield,99,9,90"), (1, "2017,Northfield,10.5,2.5,8"),
         (1, "2017,Eastport,20,4,16"), (1, "2017,District – Total,14.5,3,11.5"), (1, "2018,Eastport,n/a,0,0"),
         (1, "2019,Northfield,16777217,1,1"), (1, "2021,Northfield,12,2,10"), (1, "02021,Eastport,13,3,10"),
         (1, "2022,Eastport,50,5,45")]

OFFENCES = [(1, "id,description,c,d,e,f,date"), (3, "1,BICYCLE THEFT,x,x,x,x,2017/01/01"),
            (2, "2,Petty larceny,x,x,x,x,2022/12/31"), (4, "3,Loitering,x,x,x,x,2019/99/99"),
            (3, "4,Street robbery,x,x,x,x,2020"), (2, "5,White collar fraud,x,x,x,x,2018/03/04"),
            (1, "6,Park vandalism,x,x,x,x,2018/03/04"), (1, "7,Narcotic possession,x,x,x,x,2018/03/04"),
            (1, "8,theft,x,x,x,x,2016/12/31"), (1, "9,theft,x,x,x,x,2023/01/01"), (1, "10,theft,x,x,x,x,03/04/2019"),
            (1, '11,"theft, petty",x,x,x,x,2019/03/04'), (1, "12,theft,x"), (1, "13,theft,x,x,x,x"),
            (1, "14,theft,x,x,x,x,2019.0/03/04")]

PLACES = [(1, "id,b,c,date,e,f,g,h,i,city"), (3, "1,x,x,01/01/2020 08:15,x,x,x,x,x,EASTPORT"),
          (1, "2,x,x,12/31/2022 11:59:00 PM,x,x,x,x,x, EASTPORT\t"), (3, "3,x,x,6/7/2021,x,x,x,x,x,Eastport"),
          (1, "4,x,x,6/7/2021,x,x,x,x,x,,x"), (1, "5,x,x,6/7/2021,x,x,x,x,x,"),
          (1, "6,x,x,12/31/2019 23:59,x,x,x,x,x,EASTPORT"), (1, "7,x,x,01/01/2023 00:00,x,x,x,x,x,EASTPORT"),
          (1, "8,x,x,6/7/21,x,x,x,x,x,EASTPORT"), (1, "9,x,x,6/7/2021,x")]

PERIODS = [(1, "id,b,c,d,date,period"), (3, "1,x,x,x,2016-05-01,EVENING"), (2, "2,x,x,x,1999-05-01,EVENING"),
           (4, "3,x,x,x,unknown,MORNING"), (3, "4,x,x,x,2016-05-01T12:00:00,MIDNIGHT"),
           (2, "5,x,x,x,2016-05-01, EVENING"), (1, "6,x,x,x,2016-05-01")]


def test_rates_fixture(spark, scratch):
    got = spark_rows(feeds.rate_means_from_lines(_lines(spark, scratch, "rates", RATES)))
    assert got == [(2017, 15.0), (2019, 16777217.0), (2021, 12.5)]


def test_offences_fixture(spark, scratch):
    got = spark_rows(feeds.top_categories_from_lines(_lines(spark, scratch, "offences", OFFENCES)))
    assert got == [("Larceny", 5), ("loitering", 4), ("Burglary", 3), ("Hit & Run/runaway", 2),
                   ("Drug/Narcotic", 1)]


def test_places_fixture(spark, scratch):
    got = spark_rows(feeds.top_cities_from_lines(_lines(spark, scratch, "places", PLACES)))
    assert got == [("EASTPORT", 4), ("Eastport", 3), ("", 2)]


def test_periods_fixture(spark, scratch):
    got = spark_rows(feeds.top_periods_from_lines(_lines(spark, scratch, "periods", PERIODS)))
    assert got == [("EVENING", 5), ("MORNING", 4), ("MIDNIGHT", 3), (" EVENING", 2), ("period", 1)]
    in_2016 = spark_rows(feeds.top_periods_from_lines(_lines(spark, scratch, "periods16", PERIODS), year=2016))
    assert in_2016 == [("EVENING", 3), ("MIDNIGHT", 3), (" EVENING", 2)]


def test_quoted_scan_keeps_quoted_commas(spark, scratch):
    _lines(spark, scratch, "quoted", OFFENCES)
    df = scan_delimited(spark, os.path.join(scratch, "quoted"), {"description": 1, "date_text": 6}, quoted=True)
    row = df.where("line_no = 21").select("field_count", "description", "date_text").collect()[0]
    assert tuple(row) == (7, "theft, petty", "2019/03/04")
    plain = scan_delimited(spark, os.path.join(scratch, "quoted"), {"description": 1, "date_text": 6})
    row = plain.where("line_no = 21").select("field_count", "description", "date_text").collect()[0]
    assert tuple(row) == (8, '"theft', "x")


CLASSIFIER = [
    ("BICYCLE THEFT", "Larceny"), ("Petty larceny", "Larceny"), ("Phone harassment", "Harassment/Sex Offense"),
    ("Sex offender registry lapse", "Harassment/Sex Offense"), ("Simple assault", "Harassment/Sex Offense"),
    ("Hit and run", "Hit & Run/runaway"), ("Runaway report", "Hit & Run/runaway"), ("Street robbery", "Burglary"),
    ("Garage burglary", "Burglary"), ("Drug sale", "Drug/Narcotic"), ("Narcotic possession", "Drug/Narcotic"),
    ("Park vandalism", "Vandalism"), ("Gunshot heard", "Shots Fired/Illegal Hunting"),
    ("Flare fired", "Shots Fired/Illegal Hunting"), ("Illegal parking", "Shots Fired/Illegal Hunting"),
    ("Domestic dispute", "Domestic Disturbance"), ("Noise disturbance", "Domestic Disturbance"),
    ("Burglary and theft", "Larceny"), ("Domestic assault", "Harassment/Sex Offense"),
    ("Illegal drug lab", "Drug/Narcotic"), ("White collar fraud", "Hit & Run/runaway"),
    ("Loitering", "loitering"), ("LOITERING", "loitering"), ("  Padded ", "  padded "), ("", ""), (None, None),
]


def test_classifier_rules_and_fall_through(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(CLASSIFIER)], "i int, d string")
    got = [r[0] for r in df.orderBy("i").select(classify("d")).collect()]
    assert got == [c for _, c in CLASSIFIER]
