"""The insert path: validate a batch of reports, enforce the (mmsi, datetime) key and
file accepted rows into partitions.

Every input row ends either accepted or rejected with one reason, the first that
applies of

- ``bad_value``: a value the stored type cannot hold (an mmsi beyond the int range);
- ``missing``: no mmsi, longitude, latitude or datetime after enrichment;
- ``stored``: the key is already in the table (the stored row always wins);
- ``duplicate``: a later arrival of a key seen earlier in the batch, arrival being
  ordered by ``received_at`` then ``msg_id``.

The first arrival of each key comes from a min aggregate with map-side combine, and
rows meet it (and the stored-key flag) in one equi-join on the key, so no step sorts
all copies of a key in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparts import HOUR, epoch_seconds, hour_start, ntz
from tidemark.operators.enrich import enrich, missing_columns
from tidemark.schema import KEY, TABLE_COLUMNS
from tidemark.session import BROADCAST_ROW_LIMIT
from tidemark.sources.feed import conform

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
REJECT_ORDER = ["bad_value", "missing", "stored", "duplicate"]


def time_span(df: DataFrame, column: str = "datetime"):
    """(min, max) of a time column, or (None, None) for an empty or all-NULL column."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def stored_keys_for(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct stored keys, reading only partitions that overlap the batch's time span."""
    lo, hi = time_span(batch)
    keys = stored
    if lo is not None:
        keys = keys.where(
            (F.col("p_end") > ntz(lo)) & (F.col("p_start") <= ntz(hi))
            & F.col("datetime").between(ntz(lo), ntz(hi))
        )
    else:
        keys = keys.where(F.lit(False))
    return keys.select(*KEY).distinct()


def _checked(feed: DataFrame) -> DataFrame:
    """The feed in the stored types, with ``_pre``, the reason to refuse a row for its own values,
    and a row id."""
    return (
        conform(feed)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn(
            "_pre",
            F.when(~F.col("conform_ok"), F.lit("bad_value")).when(
                missing_columns().isNotNull(), F.lit("missing")
            ),
        )
    )


def judge(feed: DataFrame, stored: DataFrame, arrival: list[str] | None = None) -> DataFrame:
    """The feed rows that carry every required value, as sent, with ``reason``: ``stored``,
    ``duplicate`` or NULL when accepted."""
    arrival = arrival or ["received_at", "msg_id"]
    # The row id, taken before any shuffle, breaks ties between identical copies, so exactly
    # one copy of a replayed message wins.
    valid = _checked(feed).where(F.col("_pre").isNull())
    order = F.struct(
        *[e for c in arrival for e in (F.col(c).isNull(), F.col(c))], F.col("_row")
    )
    valid = valid.withColumn("_order", order)
    # The first arrival per key by a min aggregate (map-side combine), so a key carried
    # by a huge number of rows is reduced in every task before the shuffle; the
    # stored-key flag rides on the same one-row-per-key table. Rows then meet their
    # key's row in one equi-join, which adaptive execution splits for a hot key.
    firsts = valid.groupBy(*KEY).agg(F.min("_order").alias("_first"))
    known = stored_keys_for(stored, valid).withColumn("_stored", F.lit(True))
    firsts = firsts.join(known, KEY, "left")
    return valid.join(firsts, KEY, "left").withColumn(
        "reason",
        F.when(F.col("_stored"), F.lit("stored")).when(F.col("_row") != F.col("_first._row"), F.lit("duplicate")),
    ).drop("_stored", "_pre", "_row", "_order", "_first")


def classify(
    feed: DataFrame,
    stored: DataFrame,
    as_of: dt.datetime | None = None,
    arrival: list[str] | None = None,
) -> DataFrame:
    """Every feed row, enriched, with ``reason`` (NULL when accepted).

    ``stored`` is the stored table (any DataFrame with mmsi and datetime, plus
    p_start/p_end for pruning). ``arrival`` names the columns ordering arrivals. Rows are
    enriched after they have met their keys, so that what this adds is not moved.
    """
    refused = enrich(_checked(feed), as_of).where(F.col("_pre").isNotNull())
    return enrich(judge(feed, stored, arrival), as_of).unionByName(
        refused.drop("_row").withColumnRenamed("_pre", "reason")
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("msg_id", "reason")


def _index_rows(bounds) -> list:
    by_hour: dict = {}
    for p_start, p_end in bounds:
        if p_end <= p_start:
            continue
        width = int((p_end - p_start).total_seconds())
        h = HOUR.start_of(p_start)
        while h < p_end:
            by_hour.setdefault(h, []).append((-width, p_start, p_end))
            h += dt.timedelta(hours=1)
    return [(h, sorted(set(c))) for h, c in by_hour.items()]


def partition_index(partitions: DataFrame):
    """Hour buckets to the existing partitions covering them.

    One row per UTC hour touched by some partition, with the candidates ordered widest
    first, then earliest start. The index has one row per covered hour, so it stays
    small (about 8,800 rows per year of history). A partition list already held as
    local data is indexed on the driver; otherwise Spark builds the index and it is
    broadcast after a size check. Returns (index, broadcastable).
    """
    if partitions.isLocal():
        bounds = {(r["p_start"], r["p_end"]) for r in partitions.select("p_start", "p_end").collect()}
        rows = _index_rows(bounds)
        spark = partitions.sparkSession
        schema = (
            "_bucket timestamp_ntz, "
            "_cands array<struct<nw: bigint, p_start: timestamp_ntz, p_end: timestamp_ntz>>"
        )
        return spark.createDataFrame(rows, schema), len(rows) <= BROADCAST_ROW_LIMIT
    parts = partitions.select("p_start", "p_end").distinct().where(F.col("p_end") > F.col("p_start"))
    width = epoch_seconds(F.col("p_end")) - epoch_seconds(F.col("p_start"))
    buckets = F.sequence(
        hour_start(F.col("p_start")),
        F.col("p_end") - F.expr("INTERVAL 1 MICROSECOND"),
        F.expr("INTERVAL 1 HOUR"),
    )
    index = (
        parts.select("p_start", "p_end", width.alias("_w"), F.explode(buckets).alias("_bucket"))
        .groupBy("_bucket")
        .agg(
            F.sort_array(
                F.collect_list(F.struct((-F.col("_w")).alias("nw"), "p_start", "p_end"))
            ).alias("_cands")
        )
    )
    small = index.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    return index, small


def touched_partitions(rows: DataFrame, partitions: DataFrame, time_col: str = "datetime") -> list:
    """Bounds of the existing partitions that share an hour with some row. One very old row
    adds its own partition, not all the history since."""
    index, small = partition_index(partitions)
    hours = rows.select(hour_start(F.col(time_col)).alias("_bucket")).distinct()
    met = hours.join(F.broadcast(index) if small else index, "_bucket").select(F.explode("_cands").alias("c"))
    return [(r["p_start"], r["p_end"]) for r in met.select("c.p_start", "c.p_end").distinct().collect()]


def route(rows: DataFrame, partitions: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Adds ``p_start, p_end, existing``: the existing partition covering the row's time
    (widest, then earliest, if several) or else the UTC hour holding it."""
    index, small = partition_index(partitions)
    if small:
        index = F.broadcast(index)
    t = F.col(time_col)
    joined = rows.withColumn("_bucket", hour_start(t)).join(index, "_bucket", "left")
    hit = F.try_element_at(
        F.filter(F.col("_cands"), lambda c: (c["p_start"] <= t) & (t < c["p_end"])), F.lit(1)
    )
    return (
        joined.withColumn("_hit", hit)
        .withColumn("existing", F.col("_hit").isNotNull())
        .withColumn("p_start", F.coalesce(F.col("_hit.p_start"), F.col("_bucket")))
        .withColumn(
            "p_end",
            F.coalesce(F.col("_hit.p_end"), F.col("_bucket") + F.expr("INTERVAL 1 HOUR")),
        )
        .drop("_bucket", "_cands", "_hit")
    )


def accepted_rows(classified: DataFrame, partitions: DataFrame) -> DataFrame:
    """Accepted reports with the 23 stored columns and the bounds they are filed under."""
    return route(accepted(classified), partitions).select(*TABLE_COLUMNS)


def late_arrival_routing(feed: DataFrame, partitions: DataFrame) -> DataFrame:
    """Each distinct message with a report time, routed to a partition."""
    msgs = (
        feed.where(F.col("datetime").isNotNull())
        .groupBy("msg_id")
        .agg(F.any_value("datetime").alias("datetime"))
    )
    return route(msgs, partitions).select("msg_id", "datetime", "p_start", "p_end", "existing")


def _in_int_range(c):
    return c.between(INT_MIN, INT_MAX)


def first_per_key(feed: DataFrame) -> DataFrame:
    """Per key among valid rows: the first arrival's msg_id and coordinates, and copies.

    One aggregation with map-side combine: ``min`` over a struct led by the arrival
    order (missing arrival values last, as in ingest) picks the first arrival without
    ranking all rows.
    """
    valid = feed.where(
        F.col("mmsi").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("datetime").isNotNull()
        & _in_int_range(F.col("mmsi"))
    )
    return (
        valid.groupBy("mmsi", "datetime")
        .agg(
            F.min(
                F.struct(
                    F.col("received_at").isNull(), "received_at",
                    F.col("msg_id").isNull(), "msg_id", "longitude", "latitude",
                )
            ).alias("_first"),
            F.count("*").alias("copies"),
        )
        .select(
            F.col("mmsi").cast("long"),
            "datetime",
            F.col("_first.msg_id").alias("msg_id"),
            F.col("_first.longitude").alias("longitude"),
            F.col("_first.latitude").alias("latitude"),
            "copies",
        )
    )


def key_conflicts(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct incoming keys, whether each is already stored, and its feed row count."""
    keys = (
        feed.where(F.col("mmsi").isNotNull() & F.col("datetime").isNotNull() & _in_int_range(F.col("mmsi")))
        .groupBy("mmsi", "datetime")
        .agg(F.count("*").alias("feed_rows"))
    )
    known = stored_keys_for(stored, keys).select(
        F.col("mmsi").cast("long").alias("mmsi"), "datetime", F.lit(True).alias("_s")
    )
    return keys.join(known, KEY, "left").select(
        F.col("mmsi").cast("long"),
        "datetime",
        F.coalesce(F.col("_s"), F.lit(False)).alias("stored"),
        "feed_rows",
    )


def duplicate_keys(feed: DataFrame) -> DataFrame:
    """Keys carried by two or more feed rows, with rows, messages and coordinate variants.

    One aggregation: the distinct counts are planned as partial aggregates on (key,
    value) before the per-key ones, so every stage combines map-side and a key carried
    by a huge number of rows never lands in one task whole.
    """
    keyed = feed.where(F.col("mmsi").isNotNull() & F.col("datetime").isNotNull())
    return (
        keyed.groupBy("mmsi", "datetime")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("msg_id").alias("messages"),
            F.count_distinct(F.struct("longitude", "latitude")).alias("variants"),
        )
        .where(F.col("rows") > 1)
        .select(F.col("mmsi").cast("long"), "datetime", "rows", "messages", "variants")
    )


def replayed_messages(feed: DataFrame) -> DataFrame:
    """Messages delivered in two or more rows (copies are equal in every column)."""
    return (
        feed.groupBy("msg_id")
        .agg(
            F.count("*").alias("copies"),
            F.any_value("mmsi").alias("mmsi"),
            F.any_value("datetime").alias("datetime"),
        )
        .where(F.col("copies") >= 2)
        .select("msg_id", "copies", F.col("mmsi").cast("long"), "datetime")
    )


def ingest_report(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per partition receiving accepted rows: appended count and whether it existed."""
    existing = partitions.select("p_start", "p_end").distinct().withColumn("_e", F.lit(True))
    return (
        rows.groupBy("p_start", "p_end")
        .agg(F.count("*").alias("appended"))
        .join(existing, ["p_start", "p_end"], "left")
        .select("p_start", "p_end", "appended", F.coalesce(F.col("_e"), F.lit(False)).alias("existing"))
    )

