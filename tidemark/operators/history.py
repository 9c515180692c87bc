"""Traffic history that outlives the stored reports.

Before partitions expire, one row for each vessel and day of theirs is appended to a history
table. Each row tells which partition it covers and, by a digest of the row ids, with which
content. A job that is run again appends equal rows, and equal rows count once, so the
history needs no log of what was done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparts import ntz
from tidemark.operators.lifecycle import expiry_cutoff, retention_expire

RETENTION = dt.timedelta(days=7)
SUMMARY_SCHEMA = (
    "p_start timestamp_ntz, p_end timestamp_ntz, content bigint, mmsi int, day date, reports bigint, "
    "first struct<datetime: timestamp_ntz, longitude: double, latitude: double>, "
    "last struct<datetime: timestamp_ntz, longitude: double, latitude: double>"
)


def daily_summaries(df: DataFrame) -> DataFrame:
    """Per partition, vessel and day: reports, the first and the last of them, and ``content``, which
    tells one state of the partition from another. Summaries are added up before they are shuffled."""
    place = F.struct("datetime", "longitude", "latitude")
    days = df.groupBy("p_start", "p_end", "mmsi", F.to_date("datetime").alias("day")).agg(
        F.count("*").alias("reports"), F.min(place).alias("first"), F.max(place).alias("last"), F.bit_xor(F.xxhash64("uuid")).alias("content")
    )
    partitions = days.groupBy("p_start", "p_end").agg(F.bit_xor("content").alias("content"))
    return days.drop("content").join(partitions, ["p_start", "p_end"]).select("p_start", "p_end", "content", "mmsi", "day", "reports", "first", "last")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per vessel and day: the number of expired reports, and time and place of the first and
    the last of them."""
    kept = spark.read.schema(SUMMARY_SCHEMA).parquet(path).distinct()
    days = kept.groupBy("mmsi", "day").agg(F.sum("reports").alias("reports"), F.min("first").alias("first"), F.max("last").alias("last"))
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("datetime", "longitude", "latitude")]
    return days.select("mmsi", "day", "reports", *ends)


def expire_into_history(df: DataFrame, as_of: dt.datetime, path: str, retention: dt.timedelta = RETENTION) -> DataFrame:
    """The reports of partitions that stay. Those of expired partitions are first summed up in the
    history at ``path``; a partition must not leave the table before this returns. Run a stopped job
    again before other jobs change the table."""
    expired = df.where(F.col("p_end") < ntz(expiry_cutoff(as_of, retention)))
    daily_summaries(expired).write.mode("append").parquet(path)
    return retention_expire(df, as_of, retention)
