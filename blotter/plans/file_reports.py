"""The four standard reports straight from folders of raw text files.

Each feed has a folder of comma-separated text files. The files are read by
field position, cleaned and aggregated like the feed reports over stored
lines, and every result is stored as one headed CSV file, ready for a chart.
How a feed's lines are spread over its files makes no difference.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import feeds
from blotter.plans.reports import REPORTS, read_stored_report, store_result
from blotter.sources import fs
from blotter.sources.delimited import scan_delimited


@dataclass(frozen=True)
class FeedReport:
    """Which feed a stored report is made from, and how its fields become the result."""
    feed: str
    build: Callable[[DataFrame], DataFrame]


FEED_REPORTS = {
    "rates": FeedReport("rates", feeds.rate_means),
    "offences": FeedReport("offences", feeds.top_categories),
    "cities": FeedReport("places", feeds.top_places),
    "periods": FeedReport("periods", feeds.top_periods),
}


def feed_rows(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The report fields of every line in a feed's folder; lines with too few fields are dropped."""
    spec = feeds.FEEDS[feed]
    rows = scan_delimited(spark, folder, feeds.report_fields(spec), numbered=False)
    return rows.where(F.col("field_count") >= spec.min_fields)


def run_reports_from_folders(spark: SparkSession, folders: Mapping[str, str], out_dir: str) -> DataFrame:
    """Run the four reports over text folders and store them below ``out_dir``.

    ``folders`` names the folder of each feed: rates, offences, places and
    periods. The results go to ``out_dir/<report>`` (rates, offences, cities,
    periods), one CSV file with one header line each. If any of them exists
    already, nothing is run or written. Returns the stored rows: report,
    position, label, value.
    """
    targets = {report.name: f"{out_dir.rstrip('/')}/{report.name}" for report in REPORTS}
    taken = [path for path in targets.values() if fs.exists(spark, path)]
    if taken:
        raise FileExistsError(f"results exist already: {', '.join(taken)}")
    for report in REPORTS:
        source = FEED_REPORTS[report.name]
        result = source.build(feed_rows(spark, folders[source.feed], source.feed))
        store_result(result, report, targets[report.name], mode="error")
    stored = [read_stored_report(spark, report, targets[report.name]) for report in REPORTS]
    return reduce(DataFrame.unionByName, stored)
