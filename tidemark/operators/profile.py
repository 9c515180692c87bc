"""Profiles and checks of the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geometry import point
from tidemark.functions.timeparts import epoch_seconds, hour_start
from tidemark.schema import REQUIRED_STORED, STATIC_FIELDS
from tidemark.session import broadcast_if_small
from tidemark.operators.spatial import APPROX_RSD



def width_seconds():
    return epoch_seconds(F.col("p_end")) - epoch_seconds(F.col("p_start"))


def partition_rows(df: DataFrame) -> DataFrame:
    """Rows per partition: ``p_start, p_end, rows``."""
    return df.groupBy("p_start", "p_end").agg(F.count("*").alias("rows"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Bounds, width, rows, distinct vessels and time range of each partition."""
    return df.groupBy("p_start", "p_end").agg(
        F.count("*").alias("rows"),
        F.count_distinct("mmsi").alias("vessels"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    ).select(
        "p_start", "p_end", width_seconds().cast("long").alias("width_seconds"),
        "rows", "vessels", "first_datetime", "last_datetime",
    )


def file_stats_of_scan(df_with_metadata: DataFrame) -> DataFrame:
    """Files and bytes per partition for a plain Parquet snapshot, using the scan's
    ``_metadata`` column: distinct (partition, file) pairs first, then sums."""
    per_file = df_with_metadata.select(
        "p_start", "p_end",
        F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_b"),
    ).distinct()
    return per_file.groupBy("p_start", "p_end").agg(
        F.count("*").alias("files"), F.sum("_b").cast("long").alias("bytes")
    )


def partition_inventory(df: DataFrame, files: DataFrame) -> DataFrame:
    """Profile joined with file counts and bytes, ordered by p_start."""
    return (
        partition_profile(df)
        .join(files, ["p_start", "p_end"], "left")
        .select(
            "p_start", "p_end", "width_seconds", "rows", "vessels", "first_datetime", "last_datetime",
            F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
            F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
        )
        .orderBy("p_start", "p_end")
    )


def store_validate(df: DataFrame) -> DataFrame:
    """Every (row, failed constraint): missing value, repeated key, time outside its
    partition, point that disagrees with the coordinates (NaN equal to NaN)."""
    missing = F.lit(False)
    for c in REQUIRED_STORED:
        missing = missing | F.col(c).isNull()
    key_ok = F.col("mmsi").isNotNull() & F.col("datetime").isNotNull()
    # Rows per key from a count with map-side combine, joined back on the key (a join
    # adaptive execution splits for a hot key) rather than a window over the key.
    repeats_per_key = df.where(key_ok).groupBy("mmsi", "datetime").agg(F.count("*").alias("_repeats"))
    df = df.join(repeats_per_key, ["mmsi", "datetime"], "left").withColumn(
        "_repeats", F.coalesce(F.col("_repeats"), F.lit(0))
    )
    repeats = F.col("_repeats")
    out_of_partition = ~((F.col("p_start") <= F.col("datetime")) & (F.col("datetime") < F.col("p_end")))
    mismatch = ~F.col("shape").eqNullSafe(point(F.col("longitude"), F.col("latitude")))
    checks = F.array_compact(
        F.array(
            F.when(missing, F.lit("missing")),
            F.when(repeats > 1, F.lit("duplicate_key")),
            F.when(F.coalesce(out_of_partition, F.lit(False)), F.lit("out_of_partition")),
            F.when(mismatch, F.lit("shape_mismatch")),
        )
    )
    return df.select("uuid", "mmsi", "datetime", F.explode(checks).alias("check"))


def overlapping_partitions(partitions: DataFrame) -> DataFrame:
    """Pairs of distinct partitions whose ranges overlap, (a) ordered before (b).

    Overlapping ranges share an hour, so partitions are indexed by the hours they cover
    and paired by an equi-join on the hour, never by comparing all pairs.
    """
    parts = partitions.select("p_start", "p_end").distinct().where(F.col("p_end") > F.col("p_start"))
    hours = parts.withColumn(
        "_h",
        F.explode(
            F.sequence(hour_start(F.col("p_start")), F.col("p_end") - F.expr("INTERVAL 1 MICROSECOND"), F.expr("INTERVAL 1 HOUR"))
        ),
    )
    a = hours.select(F.col("p_start").alias("a_start"), F.col("p_end").alias("a_end"), "_h")
    b = broadcast_if_small(hours.select(F.col("p_start").alias("b_start"), F.col("p_end").alias("b_end"), "_h"))
    before = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_end") < F.col("b_end"))
    )
    return (
        a.join(b, "_h")
        .where(before & (F.col("a_start") < F.col("b_end")) & (F.col("b_start") < F.col("a_end")))
        .select("a_start", "a_end", "b_start", "b_end")
        .distinct()
    )


def daily_vessel_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(F.col("datetime").cast("date").alias("day")).agg(
        F.count("*").alias("reports"), F.count_distinct("mmsi").alias("vessels")
    )


def approx_vessels_per_partition(df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return df.groupBy("p_start", "p_end").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("mmsi", rsd).cast("double").alias("vessels_est"),
    )


def vessel_static_latest(df: DataFrame) -> DataFrame:
    """Per vessel, the newest non-NULL value of each static field and the last report
    time. ``max_by`` skips rows whose ordering is NULL, so ordering each field by
    ``datetime`` only where the field is set gives its newest value."""
    aggs = [F.max("datetime").alias("last_seen")]
    for f in STATIC_FIELDS:
        aggs.append(F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("datetime"))).alias(f))
    return df.groupBy("mmsi").agg(*aggs).select("mmsi", "last_seen", *STATIC_FIELDS)


def partition_skew(df: DataFrame) -> DataFrame:
    """Per partition its rows, its busiest vessel (of several, the smallest mmsi), that
    vessel's rows and their share."""
    vessels = df.groupBy("p_start", "p_end", "mmsi").agg(F.count("*").alias("n"))
    top = F.max(F.struct("n", (-F.col("mmsi").cast("long")).alias("m")))
    return vessels.groupBy("p_start", "p_end").agg(F.sum("n").alias("rows"), top.alias("_t")).select(
        "p_start", "p_end", "rows", (-F.col("_t.m")).cast("int").alias("top_mmsi"),
        F.col("_t.n").alias("top_rows"), (F.col("_t.n") / F.col("rows")).alias("share"),
    )
