"""The live feed with corrections applied.

Messages and corrections are joined as streams, whichever comes first. Both sides forget
rows that nothing can match any more. Messages and matches are kept as they come; reading
the view applies each message's corrections in their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import FIX_FIELDS, FIX_SCHEMA
from tidemark.streaming.ingest import read_feed_stream, start_append

WAIT, LAG = "1 day", "2 days"
MESSAGE = ["msg_id", "received_at", "mmsi", "datetime", *FIX_FIELDS]


def read_fixes_stream(spark: SparkSession, path: str) -> DataFrame:
    """Corrections as a stream of the Parquet files in a folder, or of one file."""
    return read_feed_stream(spark, path, schema=FIX_SCHEMA)


def matches(feed: DataFrame, fixes: DataFrame, wait: str = WAIT, lag: str = LAG) -> DataFrame:
    """A row for each message and correction of the same vessel and instant that come at most ``wait``
    apart. Rows more than ``lag`` behind the newest of their own stream may go unmatched."""
    messages = feed.select("msg_id", "received_at", "mmsi", "datetime").withWatermark("received_at", lag)
    changes = fixes.withWatermark("fixed_at", lag).select("fix_id", "fixed_at", F.col("mmsi").cast("long").alias("_mmsi"), F.col("datetime").alias("_datetime"), *FIX_FIELDS)
    near = F.col("fixed_at").between(F.col("received_at") - F.expr(f"INTERVAL {wait}"), F.col("received_at") + F.expr(f"INTERVAL {wait}"))
    joined = messages.join(changes, (F.col("mmsi") == F.col("_mmsi")) & (F.col("datetime") == F.col("_datetime")) & near)
    return joined.select("msg_id", "fix_id", "fixed_at", *FIX_FIELDS)


def start_corrected_feed(feed: DataFrame, fixes: DataFrame, root: str, wait: str = WAIT, lag: str = LAG) -> list:
    """Start the two queries behind the view at ``root``, which also holds their progress."""
    return [
        start_append(feed.select(*MESSAGE), f"{root}/messages", f"{root}/checkpoint_messages"),
        start_append(matches(feed, fixes, wait, lag), f"{root}/matches", f"{root}/checkpoint_matches"),
    ]


def read_corrected_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per message with its values after correction, and ``fixes``, how many applied. Of the
    corrections that set a field the last one counts, by time and then by id."""
    messages = spark.read.parquet(f"{root}/messages").dropDuplicates(["msg_id"])
    order = F.struct("fixed_at", "fix_id")
    last = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_{f}") for f in FIX_FIELDS]
    found = spark.read.parquet(f"{root}/matches").dropDuplicates(["msg_id", "fix_id"]).groupBy("msg_id").agg(F.count("*").alias("fixes"), *last)
    return messages.join(found, "msg_id", "left").select(
        "msg_id", "mmsi", "datetime", *[F.coalesce(f"_{f}", f).alias(f) for f in FIX_FIELDS], F.coalesce("fixes", F.lit(0)).alias("fixes")
    )
