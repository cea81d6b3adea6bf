"""Arithmetic on zone-free timestamps without any time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp, read on the wall clock.

    Built from the calendar date and the clock fields, so the session time
    zone (and its daylight-saving shifts) never enters.
    """
    c = _col(c)
    days = F.datediff(F.to_date(c), F.to_date(F.lit("1970-01-01"))).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * MICROS_PER_DAY + clock + seconds


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds, on the wall clock."""
    return epoch_micros(end) - epoch_micros(start)
