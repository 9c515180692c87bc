"""Questions about movement: what happens between a vessel's consecutive reports.

Consecutive reports are paired day by day, so that the busiest vessel's history is sorted
in many tasks; the pairs across midnight come from each day's first and last report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.spatial import zone_join

GAP = dt.timedelta(hours=1)
CELL = 0.125  # degrees
SHORTEST_STAY = 1000  # microseconds
MAX_KNOTS = 100.0
EARTH_METRES = 6371008.8
KNOT = 1852 / 3600  # metres a second


def report_pairs(df: DataFrame) -> DataFrame:
    """``mmsi, a, b`` for every two reports of a vessel that follow each other in time; ``a``
    and ``b`` hold datetime, longitude and latitude."""
    rows = df.where(F.col("mmsi").isNotNull() & F.col("datetime").isNotNull()).select(
        "mmsi", F.to_date("datetime").alias("_day"), F.struct("datetime", "longitude", "latitude").alias("b")
    )
    in_day = Window.partitionBy("mmsi", "_day").orderBy("b")
    within = rows.withColumn("a", F.lag("b").over(in_day))
    days = rows.groupBy("mmsi", "_day").agg(F.min("b").alias("b"), F.max("b").alias("_last"))
    across = days.withColumn("a", F.lag("_last").over(Window.partitionBy("mmsi").orderBy("_day")))
    return within.select("mmsi", "a", "b").unionByName(across.select("mmsi", "a", "b")).where(F.col("a").isNotNull())


def on_earth() -> Column:
    """Whether the position is a place on earth; NaN and the codes for "not available" are none."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def micros(start: Column, end: Column) -> Column:
    """Microseconds between two wall-clock times."""
    return F.timestamp_diff("MICROSECOND", start, end)


def vessel_gap_report(df: DataFrame, threshold: dt.timedelta = GAP) -> DataFrame:
    """Silences longer than ``threshold`` between two reports of a vessel."""
    length = micros(F.col("a.datetime"), F.col("b.datetime"))
    return report_pairs(df).where(length > threshold // dt.timedelta(microseconds=1)).select(
        "mmsi", F.col("a.datetime").alias("gap_start"), F.col("b.datetime").alias("gap_end"),
        (length / 1e6).alias("gap_seconds"),
        F.col("a.longitude").alias("start_longitude"), F.col("a.latitude").alias("start_latitude"),
        F.col("b.longitude").alias("end_longitude"), F.col("b.latitude").alias("end_latitude"),
    )


def great_circle(a: str, b: str) -> Column:
    """Metres between two points on a sphere of the earth's mean radius."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def track_jumps(df: DataFrame, max_knots: float = MAX_KNOTS) -> DataFrame:
    """Two consecutive reports that only a faster vessel than ``max_knots`` could have sent.
    Positions that are no place on earth are passed over."""
    moves = report_pairs(df.where(on_earth())).select(
        "mmsi", F.col("a.datetime").alias("from_datetime"), F.col("b.datetime").alias("to_datetime"),
        great_circle("a", "b").alias("metres"),
    )
    seconds = micros(F.col("from_datetime"), F.col("to_datetime")) / 1e6
    return moves.withColumn("knots", F.try_divide("metres", seconds) / KNOT).where(F.col("knots") > max_knots)


def traffic_density(df: DataFrame, cell: float = CELL, max_gap: dt.timedelta = GAP) -> DataFrame:
    """Per cell of a grid in degrees, ``cell_x`` and ``cell_y``: the hours that vessels spend there
    and how many vessels do.

    Between two reports at most ``max_gap`` apart a vessel moves evenly and straight, in degrees
    and without wrapping at 180. Each movement is cut where it crosses a line of the grid; the
    middle of a piece tells its cell. Pieces under a millisecond count as none.
    """
    length = micros(F.col("a.datetime"), F.col("b.datetime"))
    moves = report_pairs(df.where(on_earth())).where(length <= max_gap // dt.timedelta(microseconds=1)).withColumn("length", length)

    def crossings(axis: str) -> Column:
        start, step = F.col(f"a.{axis}"), F.col(f"b.{axis}") - F.col(f"a.{axis}")
        low, high = (F.floor(f(f"a.{axis}", f"b.{axis}") / cell) for f in (F.least, F.greatest))
        lines = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(lines, lambda k: F.least(F.greatest((k * cell - start) / step, F.lit(0.0)), F.lit(1.0)))

    ends = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), crossings("longitude"), crossings("latitude")))
    cut = moves.select("mmsi", "a", "b", "length", ends.alias("ends"))
    pieces = cut.select("mmsi", "a", "b", "length", F.explode(F.arrays_zip(F.expr("slice(ends, 1, size(ends) - 1)").alias("p"), F.expr("slice(ends, 2, size(ends) - 1)").alias("q"))).alias("t"))
    stay, middle = F.col("length") * (F.col("t.q") - F.col("t.p")), (F.col("t.p") + F.col("t.q")) / 2

    def cell_of(axis: str) -> Column:
        return F.floor((F.col(f"a.{axis}") + (F.col(f"b.{axis}") - F.col(f"a.{axis}")) * middle) / cell)

    stays = pieces.where(stay >= SHORTEST_STAY).select(cell_of("longitude").alias("cell_x"), cell_of("latitude").alias("cell_y"), "mmsi", stay.alias("stay"))
    by_vessel = stays.groupBy("cell_x", "cell_y", "mmsi").agg(F.sum("stay").alias("stay"))
    return by_vessel.groupBy("cell_x", "cell_y").agg((F.sum("stay") / 3.6e9).alias("hours"), F.count("*").alias("vessels"))


def zone_dwell_time(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Seconds each vessel spends in each zone per UTC day. The time between two reports
    counts when both lie in the zone, and is split at midnight."""
    begun = zone_join(report_pairs(df).select("mmsi", "a", "b", "a.longitude", "a.latitude"), zones)
    ended = zone_join(begun.select("mmsi", "a", "b", F.col("zone_id").alias("_begun"), "b.longitude", "b.latitude"), zones)
    stays = ended.where(F.col("zone_id") == F.col("_begun")).select(
        "mmsi", "zone_id", F.col("a.datetime").alias("_from"), F.col("b.datetime").alias("_to")
    )
    days = stays.withColumn("day", F.explode(F.sequence(F.to_date("_from"), F.to_date("_to"))))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    part = micros(F.greatest("_from", midnight), F.least("_to", next_midnight))
    return (
        days.groupBy("mmsi", "zone_id", "day").agg((F.sum(part) / 1e6).alias("seconds")).where(F.col("seconds") > 0)
    )
