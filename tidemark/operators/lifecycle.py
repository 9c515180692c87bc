"""Table lifecycle: geofence cleaning, compaction, retention and the maintenance pass.

Rules (``as_of`` is the UTC run time):

- retention: a partition expires when ``p_end < as_of - retention``; partitions go
  whole, one straddling the cutoff stays;
- cleaning: ``cutoff = start of the UTC hour holding as_of - (grace - 1) hours``; in
  partitions with ``p_end <= cutoff``, reports known to lie outside the zone are
  deleted (unknown positions and an unknown zone delete nothing);
- compaction: a partition is fine when shorter than ``group_by``; the group
  ``[g_start, g_start + group_by)`` holding a fine partition's start is merged when
  ``g_start < as_of - 2 * group_by``; its rows take the group's bounds, and a coarse
  partition already covering the group receives them, keeping its own copy of a key
  when an interrupted earlier run left both.

What happens to a row depends only on its partition's fate and on whether the row is
inside the zone. The fate of every partition is worked out on the driver from the
partition list (bounded by the number of partitions, never by rows), through any number
of passes; the rows are then read once, joined to that plan and filtered.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparts import DAY, HOUR, Width, ntz
from tidemark.operators.profile import partition_rows
from tidemark.operators.spatial import ZoneTest, add_inside, resolve_zone, with_inside
from tidemark.schema import TABLE_COLUMNS
from tidemark.session import broadcast_if_small

Bounds = tuple[dt.datetime, dt.datetime]


@dataclass(frozen=True)
class Settings:
    """Maintenance settings; the defaults are one-hour partitions, seven days'
    retention, zone 1, two grace partitions and one-day groups."""

    retention: dt.timedelta = dt.timedelta(days=7)
    zone_id: int = 1
    grace: int = 2
    interval: Width = HOUR
    group_by: Width = DAY
    expire: bool = True
    clean: bool = True
    compact: bool = True


def clean_cutoff(as_of: dt.datetime, grace: int = 2, interval: Width = HOUR) -> dt.datetime:
    return interval.shift(interval.start_of(as_of), -(grace - 1))


def expiry_cutoff(as_of: dt.datetime, retention: dt.timedelta) -> dt.datetime:
    return as_of - retention


def merge_before(as_of: dt.datetime, group_by: Width = DAY) -> dt.datetime:
    return group_by.shift(as_of, -2)


# -- DataFrame forms of the partition selections ----------------------------------


def cleanable_partitions(df: DataFrame, as_of: dt.datetime, grace: int = 2, interval: Width = HOUR) -> DataFrame:
    cutoff = clean_cutoff(as_of, grace, interval)
    return partition_rows(df.where(F.col("p_end") <= ntz(cutoff)))


def rows_in_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Rows of the chosen partitions: a semi join on the bounds with the (small, size
    checked) partition list broadcast, which also enables dynamic partition pruning."""
    chosen = broadcast_if_small(partitions.select("p_start", "p_end").distinct())
    return df.join(chosen, ["p_start", "p_end"], "left_semi").select(*df.columns)


def expired_partitions(df: DataFrame, as_of: dt.datetime, retention: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    cutoff = expiry_cutoff(as_of, retention)
    return partition_rows(df.where(F.col("p_end") < ntz(cutoff)))


def retention_expire(df: DataFrame, as_of: dt.datetime, retention: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    return df.where(F.col("p_end") >= ntz(expiry_cutoff(as_of, retention)))


def compaction_members(df: DataFrame, as_of: dt.datetime, group_by: Width = DAY) -> DataFrame:
    """Fine partitions whose start lies in a group old enough to merge."""
    parts = partition_rows(df)
    g = group_by.start(F.col("p_start"))
    return (
        parts.where(group_by.shorter(F.col("p_start"), F.col("p_end")))
        .withColumn("g_start", g)
        .withColumn("g_end", group_by.end(F.col("g_start")))
        .where(F.col("g_start") < ntz(merge_before(as_of, group_by)))
        .select("p_start", "p_end", "g_start", "g_end", "rows")
    )


def compaction_groups(df: DataFrame, as_of: dt.datetime, group_by: Width = DAY) -> DataFrame:
    return (
        compaction_members(df, as_of, group_by)
        .groupBy("g_start", "g_end")
        .agg(F.count("*").alias("fine_partitions"), F.sum("rows").alias("rows"))
        .orderBy("g_start")
    )


# -- the partition plan -----------------------------------------------------------


@dataclass
class Fate:
    """What maintenance does to one existing partition."""

    target: Bounds | None  # bounds its rows end in; None when expired
    cleaned: bool = False  # cleanable in some pass: rows outside the zone are deleted
    incoming: bool = False  # moved into a group whose partition already existed
    resident: bool = False  # already had the bounds of a group that received rows


@dataclass
class Plan:
    fates: dict[Bounds, Fate] = field(default_factory=dict)

    @property
    def dedupe(self) -> bool:
        return any(f.incoming for f in self.fates.values())

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                b[0], b[1],
                f.target[0] if f.target else None, f.target[1] if f.target else None,
                f.target is None, f.cleaned, f.incoming, f.resident,
            )
            for b, f in self.fates.items()
        ]
        schema = (
            "p_start timestamp_ntz, p_end timestamp_ntz, n_start timestamp_ntz, n_end timestamp_ntz, "
            "expired boolean, cleaned boolean, incoming boolean, resident boolean"
        )
        return spark.createDataFrame(rows, schema)


def plan_passes(partitions: list[Bounds], runs: list[dt.datetime], settings: Settings, zone_ok: bool = True) -> Plan:
    """Follow every partition through maintenance passes at the given times."""
    current: dict[Bounds, set[Bounds]] = {b: {b} for b in partitions}
    cleaned: set[Bounds] = set()
    expired: set[Bounds] = set()
    incoming: set[Bounds] = set()
    resident: set[Bounds] = set()
    gb = settings.group_by
    for as_of in runs:
        if settings.expire:
            cut = expiry_cutoff(as_of, settings.retention)
            for b in [b for b in current if b[1] < cut]:
                expired |= current.pop(b)
        if settings.clean and zone_ok:
            cut = clean_cutoff(as_of, settings.grace, settings.interval)
            for b, originals in current.items():
                if b[1] <= cut:
                    cleaned |= originals
        if settings.compact:
            limit = merge_before(as_of, gb)
            for b in sorted(current):
                if b not in current or b[1] >= gb.shift(b[0], 1):
                    continue  # gone, or not fine: at least one group wide
                g0 = gb.start_of(b[0])
                if g0 >= limit:
                    continue
                g = (g0, gb.shift(g0, 1))
                moved = current.pop(b)
                if g in current:
                    incoming |= moved
                    resident |= current[g] - incoming
                    current[g] |= moved
                else:
                    current[g] = moved
    fates = {}
    for target, originals in current.items():
        for o in originals:
            fates[o] = Fate(target, o in cleaned, o in incoming, o in resident)
    for o in expired:
        fates[o] = Fate(None, o in cleaned)
    return Plan(fates)


def partition_list(df: DataFrame) -> list[Bounds]:
    """Distinct partition bounds of a DataFrame: a row per partition, as in the listing of
    folders that Spark keeps for a partitioned table."""
    return [(r["p_start"], r["p_end"]) for r in df.select("p_start", "p_end").distinct().collect()]


def apply_plan(df: DataFrame, plan: Plan, zone: ZoneTest | None) -> DataFrame:
    """Rows after the plan: expired partitions dropped, rows outside the zone deleted
    from cleaned partitions, new bounds set, repeated keys from an interrupted merge
    removed. One scan; the plan is a small broadcast table."""
    spark = df.sparkSession
    frame = broadcast_if_small(plan.frame(spark))
    rows = df.join(frame, ["p_start", "p_end"], "inner").where(~F.col("expired"))
    if zone is not None and any(f.cleaned for f in plan.fates.values()):
        rows = add_inside(rows, zone, "_inside")
        rows = rows.where(~(F.col("cleaned") & F.coalesce(~F.col("_inside"), F.lit(False))))
    if plan.dedupe:
        # Keys a receiving partition already holds: a distinct with map-side combine,
        # then an anti join of the incoming rows on (new bounds, key).
        keys = ("n_start", "n_end", "mmsi", "datetime")
        held = rows.where(F.col("resident")).select(*[F.col(c).alias(f"_h_{c}") for c in keys]).distinct()
        cond = [F.col(c).eqNullSafe(F.col(f"_h_{c}")) for c in keys]
        kept_incoming = rows.where(F.col("incoming")).join(held, cond, "left_anti")
        rows = rows.where(~F.col("incoming")).unionByName(kept_incoming)
    return rows.select(
        *[c for c in TABLE_COLUMNS if c not in ("p_start", "p_end")],
        F.col("n_start").alias("p_start"),
        F.col("n_end").alias("p_end"),
    )


def plan_for(df: DataFrame, zone: ZoneTest | None, runs: list[dt.datetime], settings: Settings) -> Plan:
    return plan_passes(partition_list(df), runs, settings, zone is not None)


def _zone(zones: DataFrame | None, settings: Settings) -> ZoneTest | None:
    if zones is None or not settings.clean:
        return None
    return resolve_zone(zones, settings.zone_id)


# -- pure forms of the jobs ---------------------------------------------------------


def geofence_clean(df: DataFrame, zones: DataFrame, as_of: dt.datetime, zone_id: int = 1, grace: int = 2) -> DataFrame:
    s = Settings(zone_id=zone_id, grace=grace, expire=False, compact=False)
    zone = _zone(zones, s)
    return apply_plan(df, plan_for(df, zone, [as_of], s), zone)


def geofence_report(df: DataFrame, zones: DataFrame, as_of: dt.datetime, zone_id: int = 1, grace: int = 2) -> DataFrame:
    """Per cleanable partition: rows before, rows deleted (known outside), rows after."""
    cutoff = clean_cutoff(as_of, grace)
    rows = with_inside(df.where(F.col("p_end") <= ntz(cutoff)), zones, zone_id, "_inside")
    outside = F.coalesce(~F.col("_inside"), F.lit(False))
    return (
        rows.groupBy("p_start", "p_end")
        .agg(F.count("*").alias("rows_before"), F.sum(outside.cast("long")).alias("rows_deleted"))
        .select(
            "p_start", "p_end", "rows_before", "rows_deleted",
            (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"),
        )
    )


def compact(df: DataFrame, as_of: dt.datetime, group_by: Width = DAY) -> DataFrame:
    s = Settings(group_by=group_by, expire=False, clean=False)
    return apply_plan(df, plan_for(df, None, [as_of], s), None)


def compacted_away(df: DataFrame, as_of: dt.datetime, group_by: Width = DAY) -> DataFrame:
    """Rows that compaction moves, under their old fine bounds."""
    members = compaction_members(df, as_of, group_by)
    return rows_in_partitions(df, members)


def maintenance_pass(df: DataFrame, zones: DataFrame, as_of: dt.datetime, settings: Settings = Settings()) -> DataFrame:
    """Retention, cleaning, compaction (and reclustering, which changes no row) once."""
    zone = _zone(zones, settings)
    return apply_plan(df, plan_for(df, zone, [as_of], settings), zone)


def replay_times(start: dt.datetime, end: dt.datetime, step: dt.timedelta = dt.timedelta(hours=1)) -> list[dt.datetime]:
    if start > end:
        raise ValueError("start must not be after end")
    out, t = [], start
    while t <= end:
        out.append(t)
        t += step
    return out


def maintenance_replay(
    df: DataFrame, zones: DataFrame, start: dt.datetime, end: dt.datetime, settings: Settings = Settings()
) -> DataFrame:
    """Hourly passes from ``start`` to ``end``, each on the previous result, planned on
    the partition list and applied to the rows in one scan."""
    runs = replay_times(start, end)
    zone = _zone(zones, settings)
    return apply_plan(df, plan_for(df, zone, runs, settings), zone)


def maintenance_report(before: DataFrame, after: DataFrame, plan: Plan, emptied: set[Bounds]) -> DataFrame:
    """Per partition present before or after: rows on each side and what happened.

    ``before`` and ``after`` are row counts per partition (``p_start, p_end, rows``).
    Partitions that cleaning ``emptied`` had no rows left to merge: they are removed."""
    plan = Plan({b: f for b, f in plan.fates.items() if b not in emptied or f.target is None})
    spark = before.sparkSession
    b = before.withColumnRenamed("rows", "rows_before")
    a = after.withColumnRenamed("rows", "rows_after")
    fate = plan.frame(spark).select(
        "p_start", "p_end", "expired",
        (F.col("n_start").isNotNull() & ((F.col("n_start") != F.col("p_start")) | (F.col("n_end") != F.col("p_end")))).alias("moved"),
    )
    both = b.join(a, ["p_start", "p_end"], "full").join(broadcast_if_small(fate), ["p_start", "p_end"], "left")
    rb = F.coalesce(F.col("rows_before"), F.lit(0)).cast("long")
    ra = F.coalesce(F.col("rows_after"), F.lit(0)).cast("long")
    status = (
        F.when(F.coalesce(F.col("expired"), F.lit(False)), "expired")
        .when(F.coalesce(F.col("moved"), F.lit(False)) & F.col("rows_before").isNotNull(), "merged")
        .when(F.col("rows_before").isNotNull() & F.col("rows_after").isNull(), "removed")
        .when(F.col("rows_before").isNull(), "created")
        .when(rb != ra, "changed")
        .otherwise("unchanged")
    )
    return both.select("p_start", "p_end", rb.alias("rows_before"), ra.alias("rows_after"), status.alias("status"))
