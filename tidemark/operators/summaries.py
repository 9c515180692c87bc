"""Daily summaries that answer questions after the reports are gone.

Each UTC day is summed up once, in sketches that can be merged: quantile sketches of speeds
and sets of vessels. A question about any period merges the days' rows; a new day is added
without reading the reports of earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.spatial import zone_join
from tidemark.operators.tracks import CELL, on_earth

NO_SPEED = 102.3  # knots; this and all above mean that the speed is not available
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_SIZE = 800  # values that a quantile sketch keeps; ranks are off by about 0.5 % at most
SET_SIZE = 14  # binary logarithm of the vessels that a set keeps; estimates are off by about 2 % at most


def daily_speeds(df: DataFrame, cell: float = CELL) -> DataFrame:
    """Per UTC day, cell of a grid in degrees and hour of the day: ``reports`` with a speed, and a
    sketch of the speeds."""
    usable = df.where(on_earth() & (F.col("speedOverGroundInKnots") >= 0) & (F.col("speedOverGroundInKnots") < NO_SPEED))
    return usable.groupBy(
        F.to_date("datetime").alias("day"), F.floor(F.col("longitude") / cell).alias("cell_x"), F.floor(F.col("latitude") / cell).alias("cell_y"),
        F.hour("datetime").alias("hour"),
    ).agg(F.count("*").alias("reports"), F.kll_sketch_agg_double("speedOverGroundInKnots", QUANTILE_SIZE).alias("speeds"))


def usual_speeds(days: DataFrame) -> DataFrame:
    """Per cell and hour of the day, over all given days: the number of reports and the 5th, 50th
    and 95th percentile of their speeds."""
    merged = days.groupBy("cell_x", "cell_y", "hour").agg(F.sum("reports").alias("reports"), F.kll_merge_agg_double("speeds", QUANTILE_SIZE).alias("speeds"))
    quantiles = [F.kll_sketch_get_quantile_double("speeds", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("cell_x", "cell_y", "hour", "reports", *quantiles)


def daily_zone_vessels(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Per UTC day and zone: a sketch of the set of vessels that were in it."""
    inside = zone_join(df.select("mmsi", "datetime", "longitude", "latitude"), zones)
    return inside.groupBy(F.to_date("datetime").alias("day"), "zone_id").agg(F.theta_sketch_agg("mmsi", SET_SIZE).alias("vessels"))


def zone_shared_vessels(days: DataFrame, zones: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per pair of zones: estimates of the vessels that were in either and of those that were in both
    between two days, both included. Zones without vessels count as well."""
    period = days.where((F.col("day") >= F.lit(first)) if first else F.lit(True)).where((F.col("day") <= F.lit(last)) if last else F.lit(True))
    sets = period.groupBy("zone_id").agg(F.theta_union_agg("vessels", SET_SIZE).alias("vessels"))
    every = zones.select("zone_id").distinct().join(sets, "zone_id", "left")
    a, b = (every.select(F.col("zone_id").alias(f"zone_{side}"), F.col("vessels").alias(side)) for side in "ab")
    pairs = a.join(b, F.col("zone_a") < F.col("zone_b"))
    either = F.coalesce(F.theta_union("a", "b", SET_SIZE), "a", "b")
    estimate = [F.coalesce(F.theta_sketch_estimate(s).cast("double"), F.lit(0.0)) for s in (either, F.theta_intersection("a", "b"))]
    return pairs.select("zone_a", "zone_b", estimate[0].alias("either_est"), estimate[1].alias("both_est"))
