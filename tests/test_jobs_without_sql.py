"""Queries whose output holds random ids, run times or estimates.

Each is checked by a law that pins down everything but the random part: the exact
columns against DuckDB restatements, generated ids by form and uniqueness, estimates
against exact counts, reruns against the first run, and stream jobs against the batch
job on the same feed.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, duck, norm
from tidemark.operators import lifecycle as L
from tidemark.plans import jobs
from tidemark.plans import queries as Q
from tidemark.plans.oracles import ACCEPTED, oracle_queries
from tidemark.schema import TABLE_COLUMNS
from tidemark.session import Storage, checkpoint_root
from tidemark.sources.store import PositionTable

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
SCALES = ["sf0.001", "odd"]
FEED_CLOCK = "(SELECT max(received_at) FROM feed_reports)"
AUDIT = {"inserted", "updated"}


def folder_of(data_dir, scale):
    return os.path.join(data_dir, scale)


def accepted_sql(columns, audit=True):
    """The accepted feed rows, restated in SQL, with ``columns`` in order."""
    exprs = []
    for c in columns:
        if c == "shape":
            exprs.append("struct_pack(x := longitude, y := latitude, srid := 4326) AS shape")
        elif c in AUDIT and audit:
            exprs.append(f"coalesce({c}, {FEED_CLOCK}) AS {c}")
        else:
            exprs.append(c)
    return f"WITH {ACCEPTED} SELECT {', '.join(exprs)} FROM acc"


def check_uuids(generated, supplied):
    assert all(UUID4.match(u) for u in generated)
    assert len(set(generated)) == len(generated)
    assert not set(generated) & set(supplied)


@pytest.mark.parametrize("scale", SCALES)
def test_report_ingest_appends_accepted_rows(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    con = duck(folder)
    rows = Q.report_ingest(spark, folder)
    assert rows.columns == TABLE_COLUMNS
    cols = [c for c in TABLE_COLUMNS if c != "uuid"]
    assert diff(rows.select(*cols), con, accepted_sql(cols)) is None

    got = {(r["mmsi"], r["datetime"]): r["uuid"] for r in rows.collect()}
    sent = con.execute(f"WITH {ACCEPTED} SELECT mmsi, datetime, uuid FROM acc").fetchall()
    kept = [u for _, _, u in sent if u is not None]
    for mmsi, when, u in sent:
        if u is not None:
            assert got[(mmsi, when)] == u
    check_uuids([got[(m, w)] for m, w, u in sent if u is None], kept)

    feed_rows = con.execute("SELECT count(*) FROM feed_reports").fetchone()[0]
    assert rows.count() + Q.report_rejects(spark, folder).count() == feed_rows


def test_report_ingest_rerun_adds_nothing(spark, data_dir, scratch):
    folder = folder_of(data_dir, "odd")
    feed, stored = Q.feed(spark, folder), Q.store(spark, folder)
    as_of = Q.feed_clock(feed)
    table = PositionTable.create(spark, f"{scratch}/table", stored)
    first, _, _ = jobs.ingest(table, feed, as_of)
    n_first = first.count()
    after_first = {tuple(norm(x) for x in r) for r in table.read().collect()}
    second, _, _ = jobs.ingest(table, feed, as_of)
    assert second.count() == 0
    assert {tuple(norm(x) for x in r) for r in table.read().collect()} == after_first
    assert len(after_first) == stored.count() + n_first


def test_ingest_keeps_no_copy_of_the_batch_beside_the_table(spark, data_dir, scratch):
    folder = folder_of(data_dir, "odd")
    feed, stored = Q.feed(spark, folder), Q.store(spark, folder)
    table = PositionTable.create(spark, f"{scratch}/table", stored)
    root = checkpoint_root(spark)
    kept = set(Storage(spark, root).list_dirs(root))
    rows, rejects, report = jobs.ingest(table, feed, Q.feed_clock(feed))
    assert set(Storage(spark, root).list_dirs(root)) == kept
    # What the job returns still holds once the table has the batch, down to generated row ids.
    before = {r["uuid"] for r in stored.select("uuid").collect()}
    added = {r["uuid"] for r in table.read().select("uuid").collect()} - before
    assert {r["uuid"] for r in rows.select("uuid").collect()} == added
    assert rows.count() + rejects.count() == feed.count()
    assert report.agg(F.sum("appended")).first()[0] == rows.count() == len(added)


@pytest.mark.parametrize("scale", SCALES)
def test_uuid_default(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    con = duck(folder)
    rows = Q.uuid_default(spark, folder).collect()
    assert len(rows) == con.execute("SELECT count(*) FROM feed_reports").fetchone()[0]
    supplied = [u for (u,) in con.execute("SELECT uuid FROM feed_reports WHERE uuid IS NOT NULL").fetchall()]
    by_msg = {}
    for (m, u) in con.execute("SELECT msg_id, uuid FROM feed_reports WHERE uuid IS NOT NULL").fetchall():
        by_msg[m] = u
    for r in rows:
        assert r["supplied"] == (r["msg_id"] in by_msg)
        if r["supplied"]:
            assert r["uuid"] == by_msg[r["msg_id"]]
    check_uuids([r["uuid"] for r in rows if not r["supplied"]], supplied)


@pytest.mark.parametrize("scale", SCALES)
def test_enrich_reports(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    con = duck(folder)
    rows = Q.enrich_reports(spark, folder)
    sql = f"""
SELECT msg_id,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
            THEN struct_pack(x := longitude, y := latitude, srid := 4326) ELSE shape END AS shape,
       coalesce(inserted, {FEED_CLOCK}) AS inserted, coalesce(updated, {FEED_CLOCK}) AS updated
FROM feed_reports"""
    assert diff(rows.drop("uuid"), con, sql) is None
    uuids = Q.uuid_default(spark, folder)
    assert uuids.where(F.col("uuid").isNull()).count() == 0


def morton(lon, lat, bits=16):
    scale = (1 << bits) - 1

    def q(v, lo, hi):
        if math.isnan(v):
            return scale
        return math.floor((min(max(v, lo), hi) - lo) / (hi - lo) * scale)

    x, y, code = q(lon, -180.0, 180.0), q(lat, -90.0, 90.0), 0
    for i in range(bits):
        code |= ((x >> i) & 1) << (2 * i) | ((y >> i) & 1) << (2 * i + 1)
    return code


@pytest.mark.parametrize("scale", SCALES)
def test_spatial_order_keeps_rows_and_sorts_by_morton_key(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    ordered = Q.spatial_order(spark, folder)
    assert diff(ordered.drop("z_order"), duck(folder), "SELECT * FROM position_store") is None
    rows = ordered.select("p_start", "p_end", "longitude", "latitude", "z_order").collect()
    for r in rows:
        assert r["z_order"] == morton(r["longitude"], r["latitude"])
    keys = [(r["p_start"], r["p_end"], r["z_order"]) for r in rows]
    assert keys == sorted(keys)


def within(est, exact, tol=0.05):
    return abs(est - exact) <= tol * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_vessels_per_partition(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    exact = {
        (a, b): (n, v)
        for a, b, n, v in duck(folder).execute(
            "SELECT p_start, p_end, count(*), count(DISTINCT mmsi) FROM position_store GROUP BY ALL"
        ).fetchall()
    }
    got = Q.approx_vessels_per_partition(spark, folder).collect()
    assert {(r["p_start"], r["p_end"]) for r in got} == set(exact)
    for r in got:
        n, v = exact[(r["p_start"], r["p_end"])]
        assert r["rows"] == n
        assert within(r["vessels_est"], v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_vessels_per_zone_day(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    inside = oracle_queries()["zone_join"]
    sql = f"""SELECT zone_id, CAST(datetime AS DATE) AS day, count(*), count(DISTINCT mmsi)
FROM ({inside}) GROUP BY ALL"""
    exact = {(z, d): (n, v) for z, d, n, v in duck(folder).execute(sql).fetchall()}
    got = Q.approx_vessels_per_zone_day(spark, folder).collect()
    assert {(r["zone_id"], r["day"]) for r in got} == set(exact)
    for r in got:
        n, v = exact[(r["zone_id"], r["day"])]
        assert r["reports"] == n
        assert within(r["vessels_est"], v)


@pytest.mark.parametrize("scale", SCALES)
def test_partition_inventory(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    inv = Q.partition_inventory(spark, folder)
    sql = """SELECT p_start, p_end, CAST(epoch(p_end) - epoch(p_start) AS BIGINT) AS width_seconds,
       count(*) AS rows, count(DISTINCT mmsi) AS vessels,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM position_store GROUP BY ALL"""
    assert diff(inv.drop("files", "bytes"), duck(folder), sql) is None
    rows = inv.collect()
    assert [r["p_start"] for r in rows] == sorted(r["p_start"] for r in rows)
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in rows)


def test_maintenance_replay_equals_chained_passes(spark, data_dir):
    folder = folder_of(data_dir, "sf0.001")
    stored, zones = Q.store(spark, folder), Q.zones(spark, folder)
    clock = Q.store_clock(stored)
    start, end = clock - dt.timedelta(hours=3), clock + dt.timedelta(hours=26)
    replayed = L.maintenance_replay(stored, zones, start, end)
    current = stored
    for at in L.replay_times(start, end):
        current = spark.createDataFrame(L.maintenance_pass(current, zones, at).collect(), stored.schema)
    a = sorted(tuple(norm(x) for x in r) for r in replayed.select(*TABLE_COLUMNS).collect())
    b = sorted(tuple(norm(x) for x in r) for r in current.select(*TABLE_COLUMNS).collect())
    assert a == b


def test_maintenance_replay_of_one_instant_is_one_pass(spark, data_dir):
    folder = folder_of(data_dir, "odd")
    stored, zones = Q.store(spark, folder), Q.zones(spark, folder)
    clock = Q.store_clock(stored)
    once = L.maintenance_replay(stored, zones, clock, clock)
    assert diff(once, duck(folder), oracle_queries()["maintenance_pass"]) is None


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_cycle_is_ingest_then_maintenance(spark, data_dir, scratch, scale):
    folder = folder_of(data_dir, scale)
    feed, stored, zones = Q.feed(spark, folder), Q.store(spark, folder), Q.zones(spark, folder)
    as_of = Q.feed_clock(feed)
    final = Q.hourly_cycle(spark, folder)
    assert final.columns == TABLE_COLUMNS
    expected = L.maintenance_pass(
        stored.select(*TABLE_COLUMNS).unionByName(Q.report_ingest(spark, folder)), zones, as_of
    )
    cols = [c for c in TABLE_COLUMNS if c != "uuid"]
    a = sorted(tuple(norm(x) for x in r) for r in final.select(*cols).collect())
    b = sorted(tuple(norm(x) for x in r) for r in expected.select(*cols).collect())
    assert a == b

    table = PositionTable.create(spark, f"{scratch}/table", final)
    before = sorted(tuple(norm(x) for x in r) for r in table.read().collect())
    jobs.ingest(table, feed, as_of)
    again = jobs.maintenance_pass(table.read(), zones, as_of, PositionTable(spark, f"{scratch}/again"))
    assert sorted(tuple(norm(x) for x in r) for r in again.read().collect()) == before
