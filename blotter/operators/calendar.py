"""Weekly counts on a calendar without gaps.

Weeks start on Monday. Events are counted per key and week first, so the
calendar (keys x weeks) meets aggregated rows only; its size depends on the
number of keys and the time span, never on the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpointed


def week_of(c: Column | str) -> Column:
    """The Monday on or before a date or timestamp."""
    return F.trunc(c, "week")


def add_weeks(week: Column | str, weeks: Column | int) -> Column:
    return F.date_add(week, weeks * 7)


def weekly_counts(events: DataFrame, key: str, at: str, name: str = "events") -> DataFrame:
    """Events per key and week, with a row of 0 for every week without any.

    The calendar runs from the week of the earliest to that of the latest
    event over all keys. Events without a time are left out; keys that have
    only such events have no rows. Columns: ``key``, week_start, ``name``.
    """
    counted = checkpointed(events.where(F.col(at).isNotNull()).groupBy(key, week_of(at).alias("week_start"))
                           .agg(F.count(F.lit(1)).alias(name)), "weekly-counts")
    first, last = counted.agg(F.min("week_start")).scalar(), counted.agg(F.max("week_start")).scalar()
    weeks = counted.select(key).distinct() \
        .withColumn("week_start", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))))
    return weeks.join(counted, [key, "week_start"], "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
