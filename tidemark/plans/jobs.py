"""Jobs on stored reports.

A job reads the stored reports where they are and writes only the partitions that it changes,
to a new table that the caller names. It returns a :class:`Revision`: the unchanged partitions
and the new ones, read as one. The old files stay as they are, so readers are never disturbed,
a stopped job leaves nothing to mend and is simply run again, and whoever runs the table
decides when old partitions go. Jobs are idempotent: after a rerun at the same time nothing
has changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import lifecycle as L
from tidemark.operators.corrections import correction_report, report_corrections
from tidemark.operators.enrich import enrich
from tidemark.operators.ingest import accepted_rows, classify, ingest_report, judge, rejected, touched_partitions
from tidemark.operators.lookup import in_partitions
from tidemark.operators.profile import partition_rows
from tidemark.operators.spatial import ZoneTest, add_inside
from tidemark.sources.feed import conform
from tidemark.sources.store import PositionTable


class IngestRefused(Exception):
    """Strict ingest found rejected rows and wrote nothing."""

    def __init__(self, rejected_rows: int):
        super().__init__(f"{rejected_rows} feed rows would be rejected; nothing was written")
        self.rejected_rows = rejected_rows


def ingest(
    table: PositionTable,
    feed: DataFrame,
    as_of: dt.datetime | None = None,
    strict: bool = False,
    quarantine: str | None = None,
    base: DataFrame | None = None,
):
    """Validate ``feed`` against the table, append accepted rows, quarantine the rest.

    ``base`` holds stored reports that are kept elsewhere and only read: the batch is judged
    as if they were in the table, and filed under their partitions.

    Returns (accepted rows, rejected rows, per-partition report). Accepted rows are read back
    from the files that the job added, so generated uuids are those in the table; verdicts
    do not depend on them and need only keys. Keys already in the table win, so a rerun
    after a stop appends only what is missing and a full rerun appends nothing.
    """
    partitions = table.partitions_df()
    if base is not None:
        partitions = table.spark.createDataFrame(sorted({*partitions.collect(), *L.partition_list(base)}), partitions.schema)
    touched = touched_partitions(conform(feed), partitions)
    known = table.read(touched)
    if base is not None:
        known = known.unionByName(in_partitions(base, touched))
    rejects = rejected(classify(feed, known, as_of))
    if strict:
        n_rejected = rejects.count()
        if n_rejected:
            raise IngestRefused(n_rejected)
    if quarantine is not None:
        rejects.write.mode("append").parquet(quarantine)
    earlier = table.files()
    table.append(accepted_rows(judge(feed, known), partitions), fill=lambda rows: enrich(rows, as_of))
    rows = table.read_files(table.files() - earlier)
    return rows, rejects, ingest_report(rows, partitions)


@dataclass(frozen=True)
class Revision:
    """Stored reports after a job: those before, without the partitions that are ``gone``, and the
    ``written`` ones. ``report`` has a row per partition that the job looked at."""

    before: DataFrame
    gone: list[L.Bounds]
    written: PositionTable | None = None
    report: DataFrame | None = None

    def read(self) -> DataFrame:
        kept = in_partitions(self.before, self.gone, inside=False)
        return kept if self.written is None else kept.unionByName(self.written.read())


def partition_stats(stored: DataFrame, bounds: list, zone: ZoneTest | None) -> dict:
    """Rows and rows known outside the zone, per given partition, in one scan of them."""
    if not bounds:
        return {}
    rows = add_inside(in_partitions(stored, bounds).select("p_start", "p_end", "longitude", "latitude"), zone, "_inside")
    outside = F.coalesce(~F.col("_inside"), F.lit(False)).cast("long")
    got = rows.groupBy("p_start", "p_end").agg(F.count("*").alias("rows"), F.sum(outside).alias("outside")).collect()
    return {(r["p_start"], r["p_end"]): (r["rows"], r["outside"]) for r in got}


def run_plan(stored: DataFrame, plan: L.Plan, zone: ZoneTest | None, out: PositionTable, archive: PositionTable | None = None) -> tuple[Revision, dict]:
    """Carry out a partition plan.

    Expired partitions are left out without reading them. One scan counts, in the cleanable
    partitions, the rows known outside the zone. Partitions that lose rows and groups that
    receive rows are then written to ``out``, spatially ordered, in one job; with ``archive``
    the merged originals are kept there under their old bounds. Returns the revision and the
    counts of the cleanable partitions.
    """
    cleaned = [b for b, f in plan.fates.items() if f.cleaned and f.target is not None]
    stats = partition_stats(stored, cleaned, zone) if zone is not None else {}
    deleted = {b for b, (_, outside) in stats.items() if outside > 0}
    merged = {b for b, f in plan.fates.items() if f.target is not None and f.target != b}
    targets = {plan.fates[b].target for b in merged} | deleted
    sources = {b for b, f in plan.fates.items() if f.target in targets}
    if sources:
        sub = L.Plan({b: plan.fates[b] for b in sources})
        out.append(L.apply_plan(in_partitions(stored, sources), sub, zone if deleted else None), spatial=True)
    if archive is not None:
        archive.append(in_partitions(stored, merged))
    expired = {b for b, f in plan.fates.items() if f.target is None}
    return Revision(stored, sorted(sources | expired), out if sources else None), stats


def _counts(df: DataFrame) -> DataFrame:
    """Rows per partition, collected (one row per partition) and kept as local data."""
    spark = df.sparkSession
    rows = [(r["p_start"], r["p_end"], r["rows"]) for r in partition_rows(df).collect()]
    return spark.createDataFrame(rows, "p_start timestamp_ntz, p_end timestamp_ntz, rows long")


def maintenance_pass(stored: DataFrame, zones: DataFrame, as_of: dt.datetime, out: PositionTable, settings: L.Settings = L.Settings()) -> Revision:
    """Retention, cleaning, compaction and reclustering in one read and one write."""
    before = _counts(stored)
    zone = L._zone(zones, settings)
    plan = L.plan_passes([(r["p_start"], r["p_end"]) for r in before.collect()], [as_of], settings, zone is not None)
    revision, stats = run_plan(stored, plan, zone, out)
    emptied = {b for b, (rows, outside) in stats.items() if rows == outside}
    kept = before.join(out.spark.createDataFrame(revision.gone, "p_start timestamp_ntz, p_end timestamp_ntz"), ["p_start", "p_end"], "left_anti")
    after = kept if revision.written is None else kept.unionByName(_counts(out.read()))
    return replace(revision, report=L.maintenance_report(before, after, plan, emptied))


def geofence_clean(stored: DataFrame, zones: DataFrame, as_of: dt.datetime, out: PositionTable, zone_id: int = 1, grace: int = 2) -> Revision:
    """Delete reports outside the zone from cleanable partitions; reports per cleanable
    partition ``rows_before, rows_deleted, rows_after``."""
    settings = L.Settings(zone_id=zone_id, grace=grace, expire=False, compact=False)
    zone = L._zone(zones, settings)
    partitions = L.partition_list(stored)
    revision, counts = run_plan(stored, L.plan_passes(partitions, [as_of], settings, zone is not None), zone, out)
    if zone is None:
        cutoff = L.clean_cutoff(as_of, grace, settings.interval)
        counts = partition_stats(stored, [b for b in partitions if b[1] <= cutoff], None)
    rows = [(b[0], b[1], n, outside, n - outside) for b, (n, outside) in sorted(counts.items())]
    schema = "p_start timestamp_ntz, p_end timestamp_ntz, rows_before long, rows_deleted long, rows_after long"
    return replace(revision, report=out.spark.createDataFrame(rows, schema))


def recluster(stored: DataFrame, partitions: list, out: PositionTable) -> Revision:
    """Write the given partitions anew in spatial order; rows do not change."""
    if not partitions:
        return Revision(stored, [], None, partition_rows(stored.limit(0)))
    out.append(in_partitions(stored, partitions), spatial=True)
    return Revision(stored, [tuple(b) for b in partitions], out, partition_rows(out.read()))


def compact(stored: DataFrame, as_of: dt.datetime, out: PositionTable, group_by=L.DAY, archive: PositionTable | None = None) -> Revision:
    """Merge old fine partitions into one per group; with ``archive`` the originals are kept there
    under their old bounds."""
    settings = L.Settings(group_by=group_by, expire=False, clean=False)
    return run_plan(stored, L.plan_passes(L.partition_list(stored), [as_of], settings, False), None, out, archive)[0]


def expire(stored: DataFrame, as_of: dt.datetime, retention: dt.timedelta = dt.timedelta(days=7)) -> Revision:
    """Leave out partitions that ended before the retention period; nothing is written."""
    cut = L.expiry_cutoff(as_of, retention)
    return Revision(stored, [b for b in L.partition_list(stored) if b[1] < cut])


def apply_corrections(stored: DataFrame, fixes: DataFrame, out: PositionTable) -> Revision:
    """Apply fixes, writing only partitions that hold corrected rows."""
    report = correction_report(stored, fixes)
    report = stored.sparkSession.createDataFrame(report.collect(), report.schema)
    touched = [(r["p_start"], r["p_end"]) for r in report.collect()]
    if not touched:
        return Revision(stored, [], None, report)
    out.append(report_corrections(in_partitions(stored, touched), fixes))
    return Revision(stored, touched, out, report)
