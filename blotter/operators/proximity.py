"""Events that follow another one close by, without comparing all events of a busy place.

The globe is cut into cells so small that any two events in one cell are
within reach, and time into periods as long as the window. An event after
the first one of its cell and period therefore follows that one, whatever
its exact place. Only the first events of each cell and period are left to
compare with their surroundings, and those meet one row per place and
period. The work grows with the number of places, not with the square of
the number of events in a busy one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import checkpointed

EARTH_RADIUS = 6_371_000.0
METRES_PER_DEGREE = math.pi * EARTH_RADIUS / 180
# Cell side as a part of the reach: below 1/sqrt(2), so that a cell's diagonal stays within reach.
CELL_SIDE = 0.65
# Side of the larger blocks in which surroundings are looked up: mostly four of them hold all places within reach.
BLOCK_SIDE = 2.0


def great_circle_metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres between two points in degrees on a sphere (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return F.asin(F.least(F.sqrt(chord), F.lit(1.0))) * (2 * EARTH_RADIUS)


class Cells:
    """Rows of equal height, each divided all around the globe into cells of at most that width."""

    def __init__(self, reach: float, side: float):
        self.reach = reach
        self.height = reach * side / METRES_PER_DEGREE

    def row(self, lat: Column) -> Column:
        return F.floor(lat / self.height)

    def in_row(self, row: Column) -> Column:
        """Cells around the globe in a row, from the row's edge nearest to the equator."""
        widest = F.cos(F.radians(F.least(F.abs(row), F.abs(row + 1)) * self.height))
        return F.greatest(F.ceil(widest * (360 / self.height)), F.lit(1))

    def cell(self, row: Column, lon: Column) -> Column:
        return F.pmod(F.floor((lon + 180) / 360 * self.in_row(row)), self.in_row(row))

    def near_rows(self, lat: Column) -> Column:
        """The rows that hold points within reach (a little more, against rounding)."""
        margin = self.reach * 1.001 / METRES_PER_DEGREE
        return F.sequence(self.row(lat - margin), self.row(lat + margin))

    def near_cells(self, row: Column, lat: Column, lon: Column) -> Column:
        """The cells of a near row that hold points within reach, across the 180th meridian too."""
        angle = self.reach * 1.001 / EARTH_RADIUS
        narrowest = F.cos(F.radians(F.least(F.abs(lat) + math.degrees(angle), F.lit(90.0))))
        margin = F.when(narrowest > 2 * angle, F.degrees(F.asin(math.sin(angle) / narrowest))).otherwise(180.0)
        n = self.in_row(row)
        first, last = F.floor((lon + 180 - margin) / 360 * n), F.floor((lon + 180 + margin) / 360 * n)
        return F.array_distinct(F.transform(F.sequence(first, F.least(last, first + n - 1)), lambda i: F.pmod(i, n)))


def followers(events: DataFrame, group: str, lat: str, lon: str, at: str, reach: float, window: int) -> DataFrame:
    """Per group, its events and those that follow another: ``group``, events, following.

    An event follows another of its group that happened strictly earlier, at
    most ``window`` before it (``at`` is a whole number, in the same unit),
    and at most ``reach`` metres away. Each event counts once. Events without
    a group, place or time are left out.
    """
    cells, blocks = Cells(reach, CELL_SIDE), Cells(reach, BLOCK_SIDE)
    kept = events.select(F.col(group).alias("_group"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), F.col(at).alias("_at")) \
        .dropna().groupBy("_group", "_lat", "_lon", "_at").agg(F.count(F.lit(1)).alias("_events")) \
        .withColumn("_period", F.floor(F.col("_at") / window)).withColumn("_row", cells.row(F.col("_lat"))) \
        .withColumn("_cell", cells.cell(F.col("_row"), F.col("_lon")))
    moments = checkpointed(kept, "event-moments")

    place = ["_group", "_row", "_cell"]
    previous = Window.partitionBy(*place).orderBy("_period")
    spans = moments.groupBy(*place, "_period").agg(F.min("_at").alias("_at"), F.max("_at").alias("_last"))
    latest = F.when(F.lag("_period").over(previous) == F.col("_period") - 1, F.lag("_last").over(previous))
    unexplained = spans.withColumn("_before", latest) \
        .where(F.col("_before").isNull() | (F.col("_before") < F.col("_at") - window)).select(*place, "_at")
    firsts = checkpointed(moments.join(unexplained, [*place, "_at"]), "first-events")

    sites = moments.groupBy("_group", "_period", "_lat", "_lon").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")) \
        .withColumnsRenamed({"_lat": "_site_lat", "_lon": "_site_lon", "_period": "_site_period"}) \
        .withColumn("_site_row", blocks.row(F.col("_site_lat"))) \
        .withColumn("_site_cell", blocks.cell(F.col("_site_row"), F.col("_site_lon")))
    here = [F.col("_lat"), F.col("_lon")]
    probes = firsts.select("_group", "_lat", "_lon", "_at", "_period", F.explode(blocks.near_rows(F.col("_lat"))).alias("_site_row")) \
        .withColumn("_site_cell", F.explode(blocks.near_cells(F.col("_site_row"), *here))) \
        .withColumn("_site_period", F.explode(F.array(F.col("_period") - 1, F.col("_period"))))
    earlier = F.when(F.col("_site_period") == F.col("_period"), F.col("_first") < F.col("_at")) \
        .otherwise(F.col("_last") >= F.col("_at") - window)
    close = great_circle_metres(*here, F.col("_site_lat"), F.col("_site_lon")) <= reach
    event = ["_group", "_lat", "_lon", "_at"]
    explained = probes.join(sites, ["_group", "_site_row", "_site_cell", "_site_period"]).where(earlier & close) \
        .select(*event).distinct()

    alone = firsts.join(explained, event, "left_anti").groupBy("_group").agg(F.sum("_events").alias("_alone"))
    return moments.groupBy("_group").agg(F.sum("_events").alias("events")).join(alone, "_group", "left") \
        .select(F.col("_group").alias(group), "events", (F.col("events") - F.coalesce("_alone", F.lit(0))).alias("following"))
