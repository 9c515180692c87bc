"""Spatial operators: polygon filter, the report-zone join and zone statistics.

Zones are cut into narrow bands of latitude, each holding only the edges that reach into
it. A report meets its band in an equi-join and is tested against those few edges, so a
coastline with thousands of corners costs about as much as a rectangle. The bands are
broadcast when a count of their edges proves them small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geometry import edges_expr, inside_edges
from tidemark.functions.timeparts import hour_start
from tidemark.operators.lookup import number_rows
from tidemark.session import materialize

BANDS_PER_DEGREE = 64  # a power of two, so that the band of a latitude is exact
BROADCAST_EDGES = 1_000_000  # about 50 MB
_ZONE_FIELDS = ["_edges", "_shape", "_zx0", "_zy0", "_zx1", "_zy1"]


def _band(lat: Column) -> Column:
    """Bands cover the latitudes from -90 to 90; all that lies below shares one, all above another,
    so that a mistyped corner far away adds no bands."""
    return F.floor(F.least(F.greatest(lat, F.lit(-90.5)), F.lit(90.5)) * BANDS_PER_DEGREE).cast("long")


def zone_bands(zones: DataFrame) -> DataFrame:
    """One row per zone and band of latitude, with the zone's envelope and the edges that
    reach into the band."""
    edges = zones.withColumn("_shape", F.monotonically_increasing_id()).select(
        "zone_id", "_shape",
        F.col("shape.xmin").alias("_zx0"), F.col("shape.ymin").alias("_zy0"),
        F.col("shape.xmax").alias("_zx1"), F.col("shape.ymax").alias("_zy1"),
        F.explode(edges_expr("shape.rings")).alias("_edge"),
    )
    ends = F.col("_edge.ay"), F.col("_edge.by")
    banded = edges.withColumn("_band", F.explode(F.sequence(_band(F.least(*ends)), _band(F.greatest(*ends)))))
    return banded.groupBy("zone_id", "_shape", "_zx0", "_zy0", "_zx1", "_zy1", "_band").agg(
        F.collect_list("_edge").alias("_edges")
    )


def _checked_bands(zones: DataFrame) -> tuple[DataFrame, int]:
    """The zones' bands, computed once and broadcast if they are small, and the number of zones."""
    bands = materialize(zone_bands(zones))
    size = bands.agg(F.sum(F.size("_edges")).alias("edges"), F.count_distinct("_shape").alias("zones")).first()
    return F.broadcast(bands) if (size["edges"] or 0) <= BROADCAST_EDGES else bands, size["zones"]


def _with_band(df: DataFrame) -> DataFrame:
    return df.withColumn("_band", F.when(~F.isnan("latitude"), _band(F.col("latitude"))))


def _inside() -> Column:
    return inside_edges("longitude", "latitude", "_edges", "_zx0", "_zy0", "_zx1", "_zy1")


@dataclass(frozen=True)
class ZoneTest:
    """A zone that was looked up once, as its bands."""

    zone_id: int
    bands: DataFrame


def resolve_zone(zones: DataFrame, zone_id: int) -> ZoneTest | None:
    """Look a zone up once; None when it is unknown or was not loaded (invalid)."""
    bands, found = _checked_bands(zones.where(F.col("zone_id") == F.lit(int(zone_id))))
    if found > 1:
        raise ValueError(f"zone {zone_id} is defined more than once")
    return ZoneTest(int(zone_id), bands.drop("zone_id")) if found else None


def add_inside(df: DataFrame, zone: ZoneTest | None, name: str = "_inside") -> DataFrame:
    """Adds a boolean: inside the zone (edges included), NULL when a coordinate is
    NULL, NULL for every row when there is no zone."""
    if zone is None:
        return df.withColumn(name, F.lit(None).cast("boolean"))
    known = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    joined = _with_band(df).join(zone.bands, "_band", "left")
    return joined.withColumn(name, F.when(known, F.coalesce(_inside(), F.lit(False)))).drop("_band", *_ZONE_FIELDS)


def with_inside(df: DataFrame, zones: DataFrame, zone_id: int, name: str = "_inside") -> DataFrame:
    return add_inside(df, resolve_zone(zones, zone_id), name)


def polygon_filter(df: DataFrame, zones: DataFrame, zone_id: int) -> DataFrame:
    """Reports inside a zone or on its boundary (hole interiors outside)."""
    return with_inside(df, zones, zone_id).where(F.col("_inside")).drop("_inside")


def outside_zone(df: DataFrame, zones: DataFrame, zone_id: int = 1) -> DataFrame:
    """Reports known to lie outside a zone; unknown positions and unknown zones give none."""
    return with_inside(df, zones, zone_id).where(~F.col("_inside")).drop("_inside")


def zone_join(df: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (report, zone containing it): the report's columns plus ``zone_id``."""
    bands, _ = _checked_bands(zones)
    return _with_band(df).join(bands, "_band").where(_inside()).drop("_band", *_ZONE_FIELDS)


def zone_vessel_latest(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (zone, vessel): the newest report inside the zone. Aggregated with map-side
    combine, so a busy vessel is reduced in every task before the shuffle."""
    tagged = zone_join(df.select("mmsi", "datetime", "longitude", "latitude"), zones)
    best = F.max_by(F.struct("datetime", "longitude", "latitude"), F.col("datetime"))
    return (
        tagged.groupBy("zone_id", "mmsi")
        .agg(best.alias("_b"))
        .select("zone_id", "mmsi", "_b.datetime", "_b.longitude", "_b.latitude")
    )


def zone_hourly_traffic(df: DataFrame, zones: DataFrame) -> DataFrame:
    tagged = zone_join(df.select("mmsi", "datetime", "longitude", "latitude"), zones)
    return tagged.groupBy("zone_id", hour_start(F.col("datetime")).alias("hour")).agg(
        F.count("*").alias("reports"), F.count_distinct("mmsi").alias("vessels")
    )


APPROX_RSD = 0.01


def approx_vessels_per_zone_day(df: DataFrame, zones: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Reports (exact) and distinct vessels (HyperLogLog++ estimate) per zone and UTC day."""
    tagged = zone_join(df.select("mmsi", "datetime", "longitude", "latitude"), zones)
    return tagged.groupBy("zone_id", F.col("datetime").cast("date").alias("day")).agg(
        F.count("*").alias("reports"),
        F.approx_count_distinct("mmsi", rsd).cast("double").alias("vessels_est"),
    )


def track_in_zone(df: DataFrame, zones: DataFrame, mmsi: int, zone_id: int) -> DataFrame:
    rows = polygon_filter(df.where(F.col("mmsi") == F.lit(int(mmsi))), zones, zone_id)
    return number_rows(rows, [F.col("datetime")]).select("seq", "datetime", "longitude", "latitude")
