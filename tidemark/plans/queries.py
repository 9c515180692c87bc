"""Named queries over a folder of tables, each a function of (spark, folder).

The folder holds ``feed_reports``, ``position_store``, ``report_fixes`` and
``zone_shapes`` as Parquet; the store may be a partitioned table. Parameters not given take defaults derived from the data,
so a query means the same thing at any scale:

- the store's clock is five minutes past the end of its newest partition (the first
  scheduled run after that partition closed); maintenance and lookups use it;
- the feed's clock is its latest arrival time; ingest uses it as the run time.

Jobs that change the table read the stored reports where they are, write the changed
partitions to a new folder under the session's checkpoint folder, and return the table as
it is from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.geometry import z_order
from tidemark.functions.timeparts import DAY, EPOCH, Width, ntz
from tidemark.operators import corrections as C
from tidemark.operators import encounters as N
from tidemark.operators import enrich as E
from tidemark.operators import history as H
from tidemark.operators import ingest as I
from tidemark.operators import lifecycle as L
from tidemark.operators import lookup as K
from tidemark.operators import profile as P
from tidemark.operators import simplify as track_thinning
from tidemark.operators import spatial as S
from tidemark.operators import summaries as Y
from tidemark.operators import tracks as T
from tidemark.plans import jobs
from tidemark.schema import STORED_COLUMNS
from tidemark.session import use_utc, work_dir
from tidemark.sources.feed import conform, read_feed, read_fixes
from tidemark.sources.store import PositionTable, bound, read_store
from tidemark.sources.zones import read_zones, zone_rejects as _zone_rejects, zones_load as _zones_load

# Default query parameters that do not come from the data.
DEFAULT_BBOX = (-9.75, 35.6, -5.5, 37.45)  # xmin, ymin, xmax, ymax in degrees
DEFAULT_K = 10
DEFAULT_POLYGON_ZONE = 3
DEFAULT_CLEAN_ZONE = 1


# -- inputs ---------------------------------------------------------------------------


def feed(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, f"{folder}/feed_reports.parquet")


def store(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_store(spark, f"{folder}/position_store.parquet")


def fixes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_fixes(spark, f"{folder}/report_fixes.parquet")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return _zones_load(read_zones(spark, f"{folder}/zone_shapes.parquet"))


def store_clock(stored: DataFrame) -> dt.datetime:
    """An empty store's clock stands at the epoch, before any report."""
    row = stored.agg(F.max("p_end").alias("t")).first()
    return (row["t"] or EPOCH) + dt.timedelta(minutes=5)


def feed_clock(incoming: DataFrame) -> dt.datetime:
    row = incoming.agg(F.max(F.col("received_at").cast("timestamp_ntz")).alias("t")).first()
    return row["t"] or EPOCH


def busiest_vessels(stored: DataFrame, n: int = 3) -> list[int]:
    rows = stored.groupBy("mmsi").count().orderBy(F.desc("count"), "mmsi").limit(n).collect()
    return [r["mmsi"] for r in rows]


def busiest_vessel(stored: DataFrame) -> int:
    """0, which no vessel has, if the store is empty."""
    return next(iter(busiest_vessels(stored, 1)), 0)


def default_period(stored: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Three days up to six hours into the store clock's day: crosses the seam between
    daily and hourly partitions of a freshly maintained table."""
    clock = store_clock(stored)
    day = DAY.start_of(clock)
    return day - dt.timedelta(days=3), day + dt.timedelta(hours=6)


def new_table(spark: SparkSession, label: str) -> PositionTable:
    return PositionTable(spark, work_dir(spark, label))


# -- ingest -----------------------------------------------------------------------------


def positions_conform(spark, folder):
    df = conform(feed(spark, folder))
    return df.select(*STORED_COLUMNS, "msg_id", "conform_ok")


def point_from_lonlat(spark, folder):
    return E.with_point(feed(spark, folder)).select("msg_id", "shape")


def audit_defaults(spark, folder):
    f = feed(spark, folder)
    return E.with_audit_defaults(f, feed_clock(f)).select("msg_id", "inserted", "updated")


def uuid_default(spark, folder):
    f = feed(spark, folder)
    return E.with_uuid(f.withColumn("supplied", F.col("uuid").isNotNull())).select("msg_id", "uuid", "supplied")


def enrich_reports(spark, folder):
    f = feed(spark, folder)
    return E.enrich(f, feed_clock(f)).select("msg_id", "uuid", "shape", "inserted", "updated")


def required_check(spark, folder):
    f = feed(spark, folder)
    return E.required_check(E.enrich(f, feed_clock(f))).select("msg_id", "ok", "missing")


def first_per_key(spark, folder):
    return I.first_per_key(feed(spark, folder))


def key_conflicts(spark, folder):
    return I.key_conflicts(feed(spark, folder), store(spark, folder))


def duplicate_keys(spark, folder):
    return I.duplicate_keys(feed(spark, folder))


def replayed_messages(spark, folder):
    return I.replayed_messages(feed(spark, folder))


def _classified(spark, folder):
    f, s = feed(spark, folder), store(spark, folder)
    return I.classify(f, s, feed_clock(f)), s


def report_rejects(spark, folder):
    judged, _ = _classified(spark, folder)
    return I.rejected(judged)


def report_ingest(spark, folder):
    """Ingest the feed on top of the stored reports; the rows it added, read back."""
    f = feed(spark, folder)
    table = new_table(spark, "ingest")
    jobs.ingest(table, f, feed_clock(f), quarantine=f"{table.root}/_quarantine", base=store(spark, folder))
    return table.read()


def ingest_report(spark, folder):
    judged, s = _classified(spark, folder)
    parts = s.select("p_start", "p_end").distinct()
    return I.ingest_report(I.accepted_rows(judged, parts), parts)


def strict_ingest(spark, folder):
    """Strict ingest on top of the stored reports: (rejected, written)."""
    f = feed(spark, folder)
    table = new_table(spark, "strict")
    try:
        rows, _, _ = jobs.ingest(table, f, feed_clock(f), strict=True, base=store(spark, folder))
        result = (0, rows.count())
    except jobs.IngestRefused as refused:
        result = (refused.rejected_rows, 0)
    return spark.createDataFrame([result], "rejected long, written long")


def late_arrival_routing(spark, folder):
    s = store(spark, folder)
    return I.late_arrival_routing(feed(spark, folder), s.select("p_start", "p_end").distinct())


def positions_append(spark, folder, width: "str | Width" = "1 hour"):
    """File the stored rows into partitions of ``width`` and append them to a new table."""
    w = Width.parse(width)
    s = store(spark, folder)
    rebounded = s.withColumn("p_start", w.start(F.col("datetime"))).withColumn("p_end", w.end(F.col("p_start")))
    table = new_table(spark, "append")
    table.append(rebounded)
    return table.read()


# -- scans and lookups ----------------------------------------------------------------


def positions_scan(spark, folder):
    return K.positions_scan(store(spark, folder))


def time_range(spark, folder):
    s = store(spark, folder)
    start, end = default_period(s)
    return K.time_range(s, start, end)


def vessel_lookup(spark, folder):
    s = store(spark, folder)
    ids = busiest_vessels(s)
    return K.vessel_lookup(s, ids + ids[:1] + [0])


def key_lookup(spark, folder):
    return K.key_lookup(store(spark, folder), fixes(spark, folder))


def report_at_instant(spark, folder):
    s = store(spark, folder)
    mmsi, at = s.orderBy(F.desc("datetime"), "mmsi").select("mmsi", "datetime").first() or (0, EPOCH)
    return K.report_at_instant(s, mmsi, at)


def bbox_filter(spark, folder):
    return K.bbox_filter(store(spark, folder), *DEFAULT_BBOX).select("uuid", "mmsi", "datetime", "longitude", "latitude")


def latest_reports(spark, folder):
    return K.latest_reports(store(spark, folder), DEFAULT_K)


def latest_in_bbox(spark, folder):
    return K.latest_in_bbox(store(spark, folder), *DEFAULT_BBOX, k=DEFAULT_K)


def latest_per_vessel(spark, folder):
    return K.latest_per_vessel(store(spark, folder))


def vessel_track(spark, folder):
    s = store(spark, folder)
    start, end = default_period(s)
    return K.vessel_track(s, busiest_vessel(s), start, end)


def vessel_static_latest(spark, folder):
    return P.vessel_static_latest(store(spark, folder))


# -- spatial ----------------------------------------------------------------------------


def zones_load(spark, folder):
    return zones(spark, folder)


def zone_rejects(spark, folder):
    return _zone_rejects(read_zones(spark, f"{folder}/zone_shapes.parquet"))


def polygon_filter(spark, folder, zone_id: int = DEFAULT_POLYGON_ZONE):
    return S.polygon_filter(store(spark, folder), zones(spark, folder), zone_id).select(
        "uuid", "mmsi", "datetime", "longitude", "latitude"
    )


def outside_zone(spark, folder, zone_id: int = DEFAULT_CLEAN_ZONE):
    return S.outside_zone(store(spark, folder), zones(spark, folder), zone_id).select(
        "uuid", "mmsi", "datetime", "longitude", "latitude", "p_start", "p_end"
    )


def zone_join(spark, folder):
    return S.zone_join(store(spark, folder), zones(spark, folder)).select("uuid", "mmsi", "datetime", "zone_id")


def zone_vessel_latest(spark, folder):
    return S.zone_vessel_latest(store(spark, folder), zones(spark, folder))


def zone_hourly_traffic(spark, folder):
    return S.zone_hourly_traffic(store(spark, folder), zones(spark, folder))


def track_in_zone(spark, folder, zone_id: int = DEFAULT_CLEAN_ZONE):
    s = store(spark, folder)
    return S.track_in_zone(s, zones(spark, folder), busiest_vessel(s), zone_id)


def approx_vessels_per_zone_day(spark, folder):
    return S.approx_vessels_per_zone_day(store(spark, folder), zones(spark, folder))


# -- profiles -----------------------------------------------------------------------------


def partition_inventory(spark, folder):
    use_utc(spark)
    raw = spark.read.parquet(f"{folder}/position_store.parquet")
    files = P.file_stats_of_scan(raw.select(bound(raw, "p_start"), bound(raw, "p_end"), "_metadata"))
    return P.partition_inventory(store(spark, folder), files)


def store_validate(spark, folder):
    return P.store_validate(store(spark, folder))


def overlapping_partitions(spark, folder):
    return P.overlapping_partitions(store(spark, folder))


def daily_vessel_counts(spark, folder):
    return P.daily_vessel_counts(store(spark, folder))


def approx_vessels_per_partition(spark, folder):
    return P.approx_vessels_per_partition(store(spark, folder))


def partition_skew(spark, folder):
    return P.partition_skew(store(spark, folder))


# -- movement -------------------------------------------------------------------------


def vessel_gap_report(spark, folder):
    return T.vessel_gap_report(store(spark, folder))


def track_jumps(spark, folder):
    return T.track_jumps(store(spark, folder))


def zone_dwell_time(spark, folder):
    return T.zone_dwell_time(store(spark, folder), zones(spark, folder))


def vessel_encounters(spark, folder):
    return N.vessel_encounters(store(spark, folder))


def traffic_density(spark, folder):
    return T.traffic_density(store(spark, folder))


def track_simplify(spark, folder):
    return track_thinning.track_simplify(store(spark, folder))


def _kept(spark, days: DataFrame, label: str) -> DataFrame:
    """Daily summaries as a table with a folder for each day."""
    path = work_dir(spark, label)
    days.write.partitionBy("day").parquet(path)
    return spark.read.schema(days.schema).parquet(path)


def usual_speeds(spark, folder):
    return Y.usual_speeds(_kept(spark, Y.daily_speeds(store(spark, folder)), "speeds"))


def zone_shared_vessels(spark, folder):
    z = zones(spark, folder)
    return Y.zone_shared_vessels(_kept(spark, Y.daily_zone_vessels(store(spark, folder), z), "zone-vessels"), z)


def spatial_order(spark, folder):
    """Stored rows in storage order: partition, then Z-order of the position."""
    s = store(spark, folder).withColumn("z_order", z_order(F.col("longitude"), F.col("latitude")))
    return s.orderBy("p_start", "p_end", "z_order", "mmsi", "datetime")


# -- lifecycle ----------------------------------------------------------------------------


def cleanable_partitions(spark, folder):
    s = store(spark, folder)
    return L.cleanable_partitions(s, store_clock(s))


def rows_in_partitions(spark, folder):
    s = store(spark, folder)
    chosen = L.cleanable_partitions(s, store_clock(s))
    cutoff = L.clean_cutoff(store_clock(s))
    return L.rows_in_partitions(s.where(F.col("p_end") <= ntz(cutoff)), chosen)


def geofence_clean(spark, folder):
    """The table after cleaning."""
    s = store(spark, folder)
    return jobs.geofence_clean(s, zones(spark, folder), store_clock(s), new_table(spark, "clean")).read()


def geofence_report(spark, folder):
    s = store(spark, folder)
    return L.geofence_report(s, zones(spark, folder), store_clock(s))


def recluster(spark, folder):
    """Clean the table, then write in spatial order each partition that lost rows and kept
    some; per such partition, its rows."""
    s = store(spark, folder)
    cleaned = jobs.geofence_clean(s, zones(spark, folder), store_clock(s), new_table(spark, "clean"))
    chosen = cleaned.report.where((F.col("rows_deleted") > 0) & (F.col("rows_after") > 0))
    return jobs.recluster(cleaned.read(), L.partition_list(chosen), new_table(spark, "recluster")).report


def expired_partitions(spark, folder):
    s = store(spark, folder)
    return L.expired_partitions(s, store_clock(s))


def retention_expire(spark, folder):
    s = store(spark, folder)
    return jobs.expire(s, store_clock(s)).read()


def compaction_groups(spark, folder):
    s = store(spark, folder)
    return L.compaction_groups(s, store_clock(s))


def compaction_members(spark, folder):
    s = store(spark, folder)
    return L.compaction_members(s, store_clock(s))


def compact_partitions(spark, folder):
    s = store(spark, folder)
    return jobs.compact(s, store_clock(s), new_table(spark, "compact")).read()


def compact_archive(spark, folder):
    s = store(spark, folder)
    archive = new_table(spark, "archive")
    jobs.compact(s, store_clock(s), new_table(spark, "compact"), archive=archive)
    return archive.read()


def maintenance_pass(spark, folder):
    s = store(spark, folder)
    return jobs.maintenance_pass(s, zones(spark, folder), store_clock(s), new_table(spark, "maintain")).read()


def maintenance_report(spark, folder):
    s = store(spark, folder)
    return jobs.maintenance_pass(s, zones(spark, folder), store_clock(s), new_table(spark, "maintain")).report


def replay_period(stored: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Twelve hours either side of the store clock."""
    clock = store_clock(stored)
    return clock - dt.timedelta(hours=12), clock + dt.timedelta(hours=12)


def maintenance_replay(spark, folder):
    s = store(spark, folder)
    start, end = replay_period(s)
    return L.maintenance_replay(s, zones(spark, folder), start, end)


def report_corrections(spark, folder):
    return jobs.apply_corrections(store(spark, folder), fixes(spark, folder), new_table(spark, "correct")).read()


def correction_context(spark, folder):
    return C.correction_context(store(spark, folder), fixes(spark, folder))


def retention_history(spark, folder):
    """The history after the expired partitions were summed up in an empty one."""
    s = store(spark, folder)
    path = work_dir(spark, "history")
    H.expire_into_history(s, store_clock(s), path)
    return H.read_history(spark, path)


def unmatched_fixes(spark, folder):
    return C.unmatched_fixes(store(spark, folder), fixes(spark, folder))


def correction_report(spark, folder):
    return C.correction_report(store(spark, folder), fixes(spark, folder))


def hourly_cycle(spark, folder):
    """Ingest the feed on top of the stored reports, then one maintenance pass over both, at the
    feed's clock; the final table."""
    f, s = feed(spark, folder), store(spark, folder)
    as_of = feed_clock(f)
    added = new_table(spark, "cycle")
    jobs.ingest(added, f, as_of, quarantine=f"{added.root}/_quarantine", base=s)
    return jobs.maintenance_pass(s.unionByName(added.read()), zones(spark, folder), as_of, new_table(spark, "maintain")).read()


# -- streaming ----------------------------------------------------------------------------
