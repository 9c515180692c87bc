"""Corrections to stored reports.

A fix names a stored report by (mmsi, datetime) and carries new values; NULL means
unchanged. Per key, fixes apply in order of ``fixed_at`` then ``fix_id``, so each
field ends with the value of the last fix that sets it. The point is then re-derived
from the coordinates. Row id, key, audit times, other columns and bounds stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geometry import point
from tidemark.functions.timeparts import EPOCH, hour_start, ntz
from tidemark.operators.ingest import time_span, touched_partitions
from tidemark.operators.lookup import bounds_overlap, in_partitions
from tidemark.operators.tracks import micros
from tidemark.schema import FIX_FIELDS, KEY, TABLE_COLUMNS
from tidemark.session import broadcast_if_small

import datetime as dt


def _usable(fixes: DataFrame) -> DataFrame:
    return fixes.where(F.col("mmsi").isNotNull() & F.col("datetime").isNotNull())


def fix_values(fixes: DataFrame) -> DataFrame:
    """Per key: the final value of every corrected field and the number of fixes.

    One aggregation with map-side combine; ``max_by`` ordered by (fixed_at, fix_id)
    only over rows that set the field picks the last value set."""
    order = F.struct("fixed_at", "fix_id")
    aggs = [F.count("*").alias("_fixes")]
    for f in FIX_FIELDS:
        aggs.append(F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_fix_{f}"))
    return _usable(fixes).groupBy(*KEY).agg(*aggs)


def _touched(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    lo, hi = time_span(_usable(fixes))
    if lo is None:
        return stored.where(F.lit(False))
    return stored.where(bounds_overlap(lo, hi + dt.timedelta(microseconds=1)))


def corrected_rows(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    """Only the stored rows some fix matches, with the corrections applied."""
    values = broadcast_if_small(fix_values(fixes))
    matched = _touched(stored, fixes).join(values, KEY, "inner")
    out = matched
    for f in FIX_FIELDS:
        out = out.withColumn(f, F.coalesce(F.col(f"_fix_{f}"), F.col(f)))
    out = out.withColumn("shape", point(F.col("longitude"), F.col("latitude")))
    return out.select(*TABLE_COLUMNS, "_fixes")


def report_corrections(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    """The whole table after applying the fixes, one row per stored row."""
    values = broadcast_if_small(fix_values(fixes))
    joined = stored.join(values, KEY, "left")
    hit = F.col("_fixes").isNotNull()
    cols = []
    for c in TABLE_COLUMNS:
        if c in FIX_FIELDS:
            cols.append(F.when(hit, F.coalesce(F.col(f"_fix_{c}"), F.col(c))).otherwise(F.col(c)).alias(c))
        elif c == "shape":
            lon = F.coalesce(F.col("_fix_longitude"), F.col("longitude"))
            lat = F.coalesce(F.col("_fix_latitude"), F.col("latitude"))
            cols.append(F.when(hit, point(lon, lat)).otherwise(F.col("shape")).alias("shape"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def correction_context(stored: DataFrame, fixes: DataFrame, margin: dt.timedelta = dt.timedelta(hours=1), partitions: DataFrame | None = None) -> DataFrame:
    """The stored reports of a fix's vessel within ``margin`` of the instant that it corrects, before and
    after, with their distance from it in seconds; one row per fix and report.

    Fixes and reports meet by vessel and slot of time. Only partitions that some fix looks into
    are read; a given list of ``partitions`` spares looking for them. Fixes without an instant or without reports near it have no rows.
    """
    width = max(margin // dt.timedelta(microseconds=1), 1)

    def slot(at: Column) -> Column:
        return F.floor(micros(ntz(EPOCH), at) / width)

    wanted = _usable(fixes).select("fix_id", "mmsi", F.col("datetime").alias("_at"), (F.col("datetime") - F.lit(margin)).alias("_from"), (F.col("datetime") + F.lit(margin)).alias("_to"))
    hours = wanted.select(F.explode(F.sequence(hour_start(F.col("_from")), hour_start(F.col("_to")), F.expr("INTERVAL 1 HOUR"))).alias("datetime"))
    if partitions is None:
        partitions = stored.select("p_start", "p_end").distinct()
    near = in_partitions(stored, touched_partitions(hours.distinct(), partitions))
    slots = broadcast_if_small(wanted.withColumn("_slot", F.explode(F.sequence(slot(F.col("_from")), slot(F.col("_to"))))))
    met = near.withColumn("_slot", slot(F.col("datetime"))).join(slots, ["mmsi", "_slot"]).where(F.col("datetime").between(F.col("_from"), F.col("_to")))
    return met.select(
        "fix_id", "datetime", (micros(F.col("_at"), F.col("datetime")) / 1e6).alias("offset_seconds"),
        "longitude", "latitude", "speedOverGroundInKnots", "courseOverGroundInDegrees",
    )


def unmatched_fixes(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes that cannot apply: ``no_datetime`` or ``not_stored``."""
    no_dt = fixes.where(F.col("datetime").isNull()).select("fix_id", F.lit("no_datetime").alias("reason"))
    keys = _touched(stored, fixes).select(*KEY).distinct()
    not_stored = (
        _usable(fixes).join(keys, KEY, "left_anti").select("fix_id", F.lit("not_stored").alias("reason"))
    )
    return no_dt.unionByName(not_stored)


def correction_report(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per partition with matched rows: distinct stored rows corrected and fixes applied."""
    counts = broadcast_if_small(_usable(fixes).groupBy(*KEY).agg(F.count("*").alias("_n")))
    matched = _touched(stored, fixes).select("p_start", "p_end", *KEY).join(counts, KEY, "inner")
    per_key = matched.groupBy("p_start", "p_end", *KEY).agg(F.count("*").alias("_rows"), F.first("_n").alias("_n"))
    return per_key.groupBy("p_start", "p_end").agg(
        F.sum("_rows").cast("long").alias("rows_corrected"), F.sum("_n").cast("long").alias("fixes_applied")
    )
