"""Enrichment of incoming reports, as the table's insert trigger would do it.

- ``shape`` becomes the point of (longitude, latitude) in SRID 4326 when both are
  present, otherwise the supplied point stays (NaN counts as a value);
- a missing ``uuid`` becomes a new random version-4 uuid;
- a missing ``inserted`` or ``updated`` becomes the run time ``as_of``.
Supplied values are never replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geometry import point_from_lonlat
from tidemark.functions.timeparts import instant
from tidemark.schema import REQUIRED_INPUT


def run_time(as_of: dt.datetime | None) -> Column:
    return instant(as_of) if as_of is not None else F.current_timestamp()


def with_point(df: DataFrame) -> DataFrame:
    return df.withColumn("shape", point_from_lonlat(F.col("longitude"), F.col("latitude"), F.col("shape")))


def with_audit_defaults(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    t = run_time(as_of)
    return df.withColumn("inserted", F.coalesce(F.col("inserted"), t)).withColumn(
        "updated", F.coalesce(F.col("updated"), t)
    )


def with_uuid(df: DataFrame) -> DataFrame:
    return df.withColumn("uuid", F.coalesce(F.col("uuid"), F.expr("uuid()")))


def enrich(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Point from coordinates, default row id and default audit times, in one projection."""
    t = run_time(as_of)
    return df.withColumns(
        {
            "shape": point_from_lonlat(F.col("longitude"), F.col("latitude"), F.col("shape")),
            "uuid": F.coalesce(F.col("uuid"), F.expr("uuid()")),
            "inserted": F.coalesce(F.col("inserted"), t),
            "updated": F.coalesce(F.col("updated"), t),
        }
    )


def missing_columns(required: list[str] = REQUIRED_INPUT) -> Column:
    """Comma-separated names of the NULL required columns, or NULL when none is."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.when(names == "", F.lit(None).cast("string")).otherwise(names)


def required_check(df: DataFrame, required: list[str] = REQUIRED_INPUT) -> DataFrame:
    """Adds ``ok`` and ``missing``; NaN is a value, only NULL is missing."""
    return df.withColumn("missing", missing_columns(required)).withColumn(
        "ok", F.col("missing").isNull()
    )
