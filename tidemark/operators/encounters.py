"""Vessels that came close to each other.

Reports meet in cells of latitude, longitude and time. Each report stands in one cell and
looks into every cell that its reach touches, so neighbours across an edge are found. Cells
of longitude get wider towards the poles and close the ring at 180 degrees. Crowded cells
are split: their reports are dealt over parts, and whoever looks in looks into each part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparts import EPOCH, ntz
from tidemark.operators.tracks import EARTH_METRES, great_circle, micros, on_earth
from tidemark.session import broadcast_if_small

MAX_METRES = 3704.0  # two nautical miles
MAX_SECONDS = 600
CROWD = 5_000  # reports of a cell that one task compares with those that look in


class _Grid:
    """Cells twice as wide as the reach, so that a report touches two in each direction at most."""

    def __init__(self, metres: float, seconds: float):
        self.reach = max(math.degrees(metres / EARTH_METRES) * (1 + 1e-9), 1e-6)
        self.micros = max(int(seconds * 1e6), 1)

    def time(self, at: Column, shift: int = 0) -> Column:
        return F.floor((micros(ntz(EPOCH), at) + shift * self.micros) / (2 * self.micros))

    def band(self, latitude: Column, shift: int = 0) -> Column:
        return F.floor((latitude + shift * self.reach) / (2 * self.reach))

    def longitudes(self, latitude: Column) -> Column:
        """How far east or west a point in reach can lie: everywhere, near a pole."""
        ratio = math.sin(math.radians(min(self.reach, 90))) / F.cos(F.radians(latitude))
        return F.when(F.abs(latitude) + self.reach >= 90, 180.0).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))))

    def cells(self, band: Column) -> Column:
        """Number of cells around the earth in a band."""
        furthest = F.greatest(F.abs(band * 2 * self.reach), F.abs((band + 1) * 2 * self.reach))
        return F.greatest(F.lit(1), F.floor(360 / (2 * self.longitudes(F.least(furthest, F.lit(90.0))))))


def vessel_encounters(df: DataFrame, max_metres: float = MAX_METRES, max_seconds: float = MAX_SECONDS, crowd: int = CROWD) -> DataFrame:
    """Per two vessels and UTC day of the earlier report: ``meetings``, the pairs of their reports
    at most ``max_seconds`` and ``max_metres`` apart, and ``min_metres``, the closest one.

    Positions that are no place on earth are passed over. A pair counts once, also across cells,
    days and partitions.
    """
    grid = _Grid(max_metres, max_seconds)
    rows = df.where(on_earth() & F.col("mmsi").isNotNull() & F.col("datetime").isNotNull()).select(
        "mmsi", F.struct("datetime", "longitude", "latitude").alias("at"), F.pmod(F.col("longitude") + 180, F.lit(360.0)).alias("east")
    )
    home = rows.select(
        F.col("mmsi").alias("mmsi_a"), F.col("at").alias("a"), "east", grid.time(F.col("at.datetime")).alias("time"), grid.band(F.col("at.latitude")).alias("band"),
    ).withColumn("cell", F.least(F.floor(F.col("east") * grid.cells(F.col("band")) / 360), grid.cells(F.col("band")) - 1)).drop("east")

    def touched(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(low, high))

    looking = rows.select(F.col("mmsi").alias("mmsi_b"), F.col("at").alias("b"), "east", touched(grid.time(F.col("at.datetime"), -1), grid.time(F.col("at.datetime"), 1)).alias("time"))
    looking = looking.select("*", touched(grid.band(F.col("b.latitude"), -1), grid.band(F.col("b.latitude"), 1)).alias("band"))
    reach, cells = grid.longitudes(F.col("b.latitude")) * (1 + 1e-9), grid.cells(F.col("band"))
    first, last = (F.floor((F.col("east") + side * reach) * cells / 360) for side in (-1, 1))
    ring = F.when(last - first + 1 >= cells, F.sequence(F.lit(0).cast("long"), cells - 1)).otherwise(F.transform(F.sequence(first, last), lambda c: F.pmod(c, cells)))
    looking = looking.select("mmsi_b", "b", "time", "band", F.explode(ring).alias("cell"))

    place = ["time", "band", "cell"]
    crowded = broadcast_if_small(home.groupBy(*place).count().where(F.col("count") > crowd).select(*place, F.ceil(F.col("count") / crowd).alias("parts")))
    home = home.join(crowded, place, "left").withColumn("part", F.pmod(F.xxhash64("mmsi_a", "a.datetime"), F.coalesce("parts", F.lit(1)))).drop("parts")
    looking = looking.join(crowded, place, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")

    near = home.join(looking, [*place, "part"]).where(
        (F.col("mmsi_a") < F.col("mmsi_b")) & (F.abs(micros(F.col("a.datetime"), F.col("b.datetime"))) <= int(max_seconds * 1e6))
    ).select("mmsi_a", "mmsi_b", F.to_date(F.least("a.datetime", "b.datetime")).alias("day"), great_circle("a", "b").alias("metres"))
    return near.where(F.col("metres") <= max_metres).groupBy("mmsi_a", "mmsi_b", "day").agg(F.count("*").alias("meetings"), F.min("metres").alias("min_metres"))
