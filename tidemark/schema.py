"""Column names and types of the stored position table, the raw feed and zones."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

POLYGON = T.StructType(
    [
        T.StructField("rings", T.ArrayType(T.ArrayType(XY))),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

WGS84 = 4326

# The 23 stored columns of a position report, in table order, with their types.
STORED_FIELDS: list[tuple[str, T.DataType]] = [
    ("uuid", T.StringType()),
    ("mmsi", T.IntegerType()),
    ("shape", POINT),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("datetime", T.TimestampNTZType()),
    ("inserted", T.TimestampType()),
    ("updated", T.TimestampType()),
    ("courseOverGroundInDegrees", T.DoubleType()),
    ("speedOverGroundInKnots", T.DoubleType()),
    ("draughtInMeters", T.DoubleType()),
    ("vesselType", T.IntegerType()),
    ("distanceFromDeviceToBowInMeters", T.DoubleType()),
    ("distanceFromDeviceToSternInMeters", T.DoubleType()),
    ("distanceFromDeviceToPortInMeters", T.DoubleType()),
    ("distanceFromDeviceToStarboardInMeters", T.DoubleType()),
    ("imo", T.IntegerType()),
    ("headingInDegrees", T.IntegerType()),
    ("navigationalStatus", T.IntegerType()),
    ("name", T.StringType()),
    ("destination", T.StringType()),
    ("vesselCallSign", T.StringType()),
    ("estimatedTimeOfArrival", T.StringType()),
]

STORED_COLUMNS = [name for name, _ in STORED_FIELDS]
STORED_TYPES = dict(STORED_FIELDS)
BOUNDS = ["p_start", "p_end"]
TABLE_COLUMNS = STORED_COLUMNS + BOUNDS
KEY = ["mmsi", "datetime"]

# Values every stored row must carry (the table's NOT NULL columns).
REQUIRED_STORED = ["uuid", "mmsi", "longitude", "latitude", "datetime", "inserted", "updated"]
# Values an incoming report must carry once enrichment has filled the defaults.
REQUIRED_INPUT = ["mmsi", "longitude", "latitude", "datetime"]

# Voyage and static fields a vessel sends only now and then.
STATIC_FIELDS = ["name", "vesselCallSign", "imo", "vesselType", "draughtInMeters", "destination"]

STORED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STORED_FIELDS])
TABLE_SCHEMA = T.StructType(
    STORED_SCHEMA.fields
    + [T.StructField("p_start", T.TimestampNTZType()), T.StructField("p_end", T.TimestampNTZType())]
)

# The raw feed: receiver metadata, then the stored columns as sent (mmsi still a long).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [
        T.StructField(n, T.LongType() if n == "mmsi" else t)
        for n, t in STORED_FIELDS
    ]
)

ZONE_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("ewkt", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

FIX_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("fixed_at", T.TimestampType()),
        T.StructField("mmsi", T.IntegerType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("speedOverGroundInKnots", T.DoubleType()),
        T.StructField("courseOverGroundInDegrees", T.DoubleType()),
        T.StructField("draughtInMeters", T.DoubleType()),
        T.StructField("navigationalStatus", T.IntegerType()),
        T.StructField("destination", T.StringType()),
        T.StructField("estimatedTimeOfArrival", T.StringType()),
    ]
)
FIX_FIELDS = [f.name for f in FIX_SCHEMA.fields if f.name not in ("fix_id", "fixed_at", "mmsi", "datetime")]
