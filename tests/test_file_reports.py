"""The four reports over folders of text files. All lines are made up for the test."""

import os

import pytest
from oracle import spark_rows

from blotter.plans.file_reports import run_reports_from_folders

LINES = {
    "rates": ["2018,Eastport,20,4,16", "2017,Northfield,10.5,2.5,8", "2017,Eastport,20,4,16", "2017,Short", "2018,Northfield,n/a,1,1",
              "2016,Eastport,99,9,90", ""],
    "offences": ["report_id,description,c,d,e,f,date_reported", "1,BICYCLE THEFT,x,x,x,x,2017/01/01", "2,Loitering,x,x,x,x,2018/01/01",
                 "3,Loitering,x,x,x,x,2018/01/01", "4,theft,x"],
    "places": ["incident_id,b,c,start,e,f,g,h,i,city", "1,x,x,01/01/2020,x,x,x,x,x,Eastport", "2,x,x,01/01/2020,x,x,x,x,x, Eastport\t"],
    "periods": ["1,x,x,x,2016-05-01,DAY", "2,x,x,x,unknown,DAY", "3,x,x,x,2016-05-01,EVENING", "4,x"],
}
WANTED = [("rates", 1, "2017", 15.25), ("rates", 2, "2018", 20.0), ("offences", 1, "loitering", 2.0), ("offences", 2, "Larceny", 1.0),
          ("cities", 1, "Eastport", 2.0), ("periods", 1, "DAY", 2.0), ("periods", 2, "EVENING", 1.0)]


def _folders(scratch, files, line_break="\n"):
    """One folder per feed, its lines dealt over so many files."""
    for feed, lines in LINES.items():
        os.makedirs(f"{scratch}/{feed}")
        for n in range(files):
            with open(f"{scratch}/{feed}/{n}.csv", "w", newline="") as out:
                out.writelines(line + line_break for line in lines[n::files])
    return {feed: f"{scratch}/{feed}" for feed in LINES}


@pytest.mark.parametrize("files,line_break", [(1, "\n"), (3, "\r\n")])
def test_results_do_not_depend_on_the_files(spark, scratch, files, line_break):
    got = spark_rows(run_reports_from_folders(spark, _folders(scratch, files, line_break), f"{scratch}/out"))
    assert sorted(got) == sorted(WANTED)


def test_each_result_is_one_file_with_one_header(spark, scratch):
    run_reports_from_folders(spark, _folders(scratch, 2), f"{scratch}/out")
    headers = {"rates": "Year,CrimeRate", "offences": "CrimeType,Occurrence", "cities": "City,Occurrence", "periods": "Time,Occurrence"}
    for report, header in headers.items():
        parts = [name for name in os.listdir(f"{scratch}/out/{report}") if name.startswith("part-")]
        assert len(parts) == 1
        with open(f"{scratch}/out/{report}/{parts[0]}") as file:
            lines = file.read().splitlines()
        assert lines[0] == header and lines.count(header) == 1
        assert [line.rsplit(",", 1)[0] for line in lines[1:]] == [label for name, _, label, _ in WANTED if name == report]


def test_an_existing_result_is_not_overwritten(spark, scratch):
    folders = _folders(scratch, 1)
    os.makedirs(f"{scratch}/out/periods")
    with pytest.raises(FileExistsError, match="periods"):
        run_reports_from_folders(spark, folders, f"{scratch}/out")
    assert os.listdir(f"{scratch}/out") == ["periods"]
