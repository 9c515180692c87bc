"""What jobs write and leave, stopped jobs, reads of chosen partitions, and numbering over many tasks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ingest import touched_partitions
from tidemark.operators.lookup import number_rows
from tidemark.plans import jobs
from tidemark.plans import queries as Q
from tidemark.sources.store import PositionTable, read_store


@pytest.fixture(scope="module")
def two_partitions(spark, data_dir):
    rows = read_store(spark, f"{data_dir}/sf0.001/position_store.parquet")
    bounds = [tuple(r) for r in rows.select("p_start", "p_end").distinct().orderBy("p_start").limit(2).collect()]
    return rows.where(F.col("p_start").isin([b[0] for b in bounds])).cache(), bounds


def files(root: str) -> dict[str, int]:
    return {str(p): p.stat().st_size for p in Path(root).rglob("part-*.parquet")}


def test_jobs_write_changed_partitions_only(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    table = PositionTable.create(spark, f"{scratch}/table", Q.store(spark, folder))
    stored, zones, before = table.read(), Q.zones(spark, folder), files(table.root)
    as_of = Q.store_clock(stored)
    todo = {
        "clean": lambda out: jobs.geofence_clean(stored, zones, as_of, out),
        "merge": lambda out: jobs.compact(stored, as_of, out),
        "correct": lambda out: jobs.apply_corrections(stored, Q.fixes(spark, folder), out),
        "maintain": lambda out: jobs.maintenance_pass(stored, zones, as_of, out),
    }
    for name, job in todo.items():
        done = job(PositionTable(spark, f"{scratch}/{name}"))
        new, kept = set(done.written.partitions()), set(table.partitions()) - set(done.gone)
        assert new and kept and not new & kept, name
        assert {(r.p_start, r.p_end) for r in done.read().select("p_start", "p_end").distinct().collect()} == new | kept, name
        whole = stored.join(spark.createDataFrame(done.gone, "p_start timestamp_ntz, p_end timestamp_ntz"), ["p_start", "p_end"]).count()
        assert done.written.read().count() <= whole < stored.count(), name
    assert jobs.expire(stored, as_of).written is None
    assert files(table.root) == before


def test_a_stopped_job_is_run_again(spark, data_dir, scratch, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    stored, zones = Q.store(spark, folder), Q.zones(spark, folder)
    as_of = Q.store_clock(stored)
    whole = jobs.maintenance_pass(stored, zones, as_of, PositionTable(spark, f"{scratch}/whole")).read()
    append = PositionTable.append

    def stopped(self, df, spatial=False):
        append(self, df.limit(50), spatial)
        raise KeyboardInterrupt

    monkeypatch.setattr(PositionTable, "append", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.maintenance_pass(stored, zones, as_of, PositionTable(spark, f"{scratch}/stopped"))
    monkeypatch.undo()
    again = jobs.maintenance_pass(stored, zones, as_of, PositionTable(spark, f"{scratch}/again")).read()
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_only_the_folders_of_chosen_partitions_are_read(spark, scratch, two_partitions):
    rows, bounds = two_partitions
    table = PositionTable.create(spark, f"{scratch}/table", rows)
    files = table.read(bounds[:1]).inputFiles()
    assert files and all(f"p_end={bounds[0][1]:%Y%m%d%H%M%S}/" in f for f in files)
    assert table.read([(dt.datetime(1990, 1, 1), dt.datetime(1990, 1, 2))]).count() == 0


def test_one_old_report_opens_its_own_partition_only(spark, data_dir):
    parts = read_store(spark, f"{data_dir}/sf0.001/position_store.parquet").select("p_start", "p_end").distinct()
    bounds = sorted(tuple(r) for r in parts.collect())
    minute = dt.timedelta(minutes=1)
    times = [(bounds[0][0] + minute,), (bounds[-1][0] + minute,), (dt.datetime(1990, 1, 1),), (None,)]
    batch = spark.createDataFrame(times, "datetime timestamp_ntz")
    assert sorted(touched_partitions(batch, parts)) == [bounds[0], bounds[-1]]


def test_rows_are_numbered_without_gaps_over_many_tasks(spark):
    wide = spark.range(600_000).select(F.xxhash64("id").alias("place"), F.sha2(F.col("id").cast("string"), 512).alias("load"), "id")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        got = number_rows(wide, [F.col("place")])
        row = got.agg(F.count("*"), F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()
        assert tuple(row) == (600_000, 600_000, 1, 600_000)
        firsts = [r.place for r in got.orderBy("seq").select("place").limit(1000).collect()]
        assert firsts == [r.place for r in wide.orderBy("place").select("place").limit(1000).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
