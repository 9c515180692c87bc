"""Lookups on the stored table by time, vessel, key and rectangle.

Time predicates are paired with a predicate on the partition bounds, which Spark
evaluates against folder names (partition pruning) or Parquet row-group statistics.
A filter on ``datetime`` alone would read every partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.geometry import in_box
from tidemark.functions.timeparts import ntz
from tidemark.operators.ingest import time_span
from tidemark.schema import KEY, TABLE_COLUMNS
from tidemark.session import broadcast_if_small, materialize


def bounds_overlap(start: dt.datetime, end: dt.datetime) -> Column:
    """Partitions [p_start, p_end) that can hold a time in [start, end)."""
    return (F.col("p_start") < ntz(end)) & (F.col("p_end") > ntz(start))


def in_partitions(df: DataFrame, bounds: Iterable[tuple[dt.datetime, dt.datetime]], inside: bool = True) -> DataFrame:
    """Reports of the given partitions, or of all others. On a partitioned table only the folders that
    are asked for are read."""
    of_start: dict[dt.datetime, list[dt.datetime]] = {}
    for start, end in bounds:
        of_start.setdefault(end - start, []).append(start)
    chosen = F.lit(False)
    for width, starts in of_start.items():
        chosen = chosen | (F.col("p_start").isin([ntz(s) for s in starts]) & (F.col("p_end") == F.col("p_start") + F.lit(width)))
    return df.where(chosen if inside else ~chosen)


def time_range(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Reports with start <= datetime < end; empty when start >= end."""
    if start >= end:
        return df.where(F.lit(False))
    return df.where(bounds_overlap(start, end)).where(
        (F.col("datetime") >= ntz(start)) & (F.col("datetime") < ntz(end))
    )


def vessel_lookup(df: DataFrame, ids: "Iterable[int] | DataFrame") -> DataFrame:
    """All reports of the given vessels: a literal list is pushed to the scan, a table of
    ids becomes a semi join (broadcast when small)."""
    if isinstance(ids, DataFrame):
        wanted = broadcast_if_small(ids.select(F.col(ids.columns[0]).cast("int").alias("mmsi")).distinct())
        return df.join(wanted, "mmsi", "left_semi").select(*df.columns)
    wanted = sorted({int(i) for i in ids})
    return df.where(F.col("mmsi").isin(wanted))


def key_lookup(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows whose (mmsi, datetime) is among ``keys``; each stored row at most once."""
    wanted = keys.where(F.col("mmsi").isNotNull() & F.col("datetime").isNotNull()).select(
        F.col("mmsi").cast("int").alias("mmsi"), "datetime"
    ).distinct()
    lo, hi = time_span(wanted)
    if lo is None:
        return df.where(F.lit(False))
    pruned = df.where(bounds_overlap(lo, hi + dt.timedelta(microseconds=1)))
    return pruned.join(broadcast_if_small(wanted), KEY, "left_semi").select(*df.columns)


def report_at_instant(df: DataFrame, mmsi: int, at: dt.datetime) -> DataFrame:
    """The report of one vessel at one exact instant, reading only the covering partition."""
    return df.where(
        (F.col("p_start") <= ntz(at)) & (F.col("p_end") > ntz(at))
        & (F.col("mmsi") == F.lit(int(mmsi))) & (F.col("datetime") == ntz(at))
    )


def bbox_filter(df: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Reports in the closed rectangle; the bounds reach Parquet as pushed filters."""
    return df.where(
        (F.col("longitude") >= float(xmin)) & (F.col("longitude") <= float(xmax))
        & (F.col("latitude") >= float(ymin)) & (F.col("latitude") <= float(ymax))
    ).where(in_box(F.col("longitude"), F.col("latitude"), xmin, ymin, xmax, ymax))


def number_rows(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which must be a total order) without moving
    them into one task: a range-partitioned sort, then each row's position inside its
    partition plus the sizes of the partitions before it. Positions and sizes are taken
    from one stored result, as a second range sort may cut the rows elsewhere."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = materialize(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    ids = ids.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND((1 << 33) - 1)
    )
    sizes = ids.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        ids.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("int"))
        .drop("_mid", "_part", "_local", "_off")
    )


def latest_reports(df: DataFrame, k: int = 10) -> DataFrame:
    """The k newest reports (datetime descending, then mmsi), numbered by rank."""
    if k <= 0:
        raise ValueError("k must be positive")
    top = df.orderBy(F.col("datetime").desc(), F.col("mmsi").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("datetime").desc(), F.col("mmsi").asc())).cast("int")
    )
    return ranked.select("rank", *[c for c in df.columns])


def latest_per_vessel(df: DataFrame) -> DataFrame:
    """Each vessel's newest report. Planned as a two-phase group limit: every task keeps
    one row per vessel before the shuffle, so a busy vessel does not load one task."""
    w = Window.partitionBy("mmsi").orderBy(F.col("datetime").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def vessel_track(df: DataFrame, mmsi: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One vessel's reports over [start, end) in time order, numbered by ``seq``."""
    rows = time_range(df, start, end).where(F.col("mmsi") == F.lit(int(mmsi)))
    numbered = number_rows(rows, [F.col("datetime")])
    return numbered.select(
        "seq", "datetime", "longitude", "latitude", "speedOverGroundInKnots",
        "courseOverGroundInDegrees", "headingInDegrees", "p_start", "p_end",
    )


def latest_in_bbox(df: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float, k: int = 10) -> DataFrame:
    inside = bbox_filter(df, xmin, ymin, xmax, ymax)
    return latest_reports(inside, k).select("rank", "uuid", "mmsi", "datetime", "longitude", "latitude")


def positions_scan(df: DataFrame) -> DataFrame:
    return df.select(*TABLE_COLUMNS)
