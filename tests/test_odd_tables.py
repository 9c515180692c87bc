"""Queries on an empty store, and on zones with a mistyped corner far off the earth."""

from __future__ import annotations

import inspect

import pytest

from compare import diff, duck
from tidemark.plans import queries as Q
from tidemark.plans.oracles import oracle_queries

TABLES = ["feed_reports", "position_store", "report_fixes", "zone_shapes"]
HELPERS = {"feed", "store", "fixes", "zones"}
QUERIES = sorted(n for n, f in vars(Q).items() if inspect.isfunction(f) and f.__module__ == Q.__name__ and n[0] != "_" and n not in HELPERS
                 and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"])
ON_THE_FEED_ALONE = {"positions_conform", "point_from_lonlat", "audit_defaults", "uuid_default", "enrich_reports", "required_check", "first_per_key",
                     "duplicate_keys", "replayed_messages", "zones_load", "zone_rejects"}
STREAMS = {n for n in QUERIES if n.startswith("stream_")}


def tables(spark, data_dir, folder, **changed) -> str:
    for name in TABLES:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        changed.get(name, lambda x: x)(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_reports(spark, data_dir, tmp_path_factory):
    return tables(spark, data_dir, tmp_path_factory.mktemp("none"), position_store=lambda x: x.limit(0), feed_reports=lambda x: x.limit(0))


@pytest.fixture(scope="module")
def far_corner(spark, data_dir, tmp_path_factory):
    """Two zones made up for the test: latitudes with a lost decimal point and beyond any number."""
    rows = [(901, "SRID=4326;POLYGON((-20 20, 10 20, 10 43123456, -20 20))", None), (902, "SRID=4326;POLYGON((-20 -1e7, 10 20, 10 5e12, -20 -1e7))", "far")]
    more = spark.createDataFrame(rows, "zone_id long, ewkt string, note string")
    return tables(spark, data_dir, tmp_path_factory.mktemp("far"), zone_shapes=lambda x: x.unionByName(more))


@pytest.mark.parametrize("name", [n for n in QUERIES if n not in STREAMS | ON_THE_FEED_ALONE])
def test_an_empty_store_gives_no_rows(spark, no_reports, name):
    rows = getattr(Q, name)(spark, no_reports).collect()
    fixed = {"strict_ingest": 1, "unmatched_fixes": None, "zone_shared_vessels": None}
    assert fixed.get(name, 0) in (len(rows), None)


@pytest.mark.parametrize("name", ["zone_join", "zone_hourly_traffic", "zone_vessel_latest", "zone_dwell_time"])
def test_far_off_corners_are_only_far(spark, far_corner, name):
    rows = getattr(Q, name)(spark, far_corner)
    assert rows.where("zone_id > 900").count() > 0
    assert diff(rows, duck(f"{far_corner}", "*.parquet"), oracle_queries()[name]) is None


def test_a_corner_beyond_any_number(spark, data_dir, tmp_path):
    rows = spark.createDataFrame([(903, "SRID=4326;POLYGON((-20 20, 10 20, 10 1e999, -20 20))", None)], "zone_id long, ewkt string, note string")
    folder = tables(spark, data_dir, tmp_path, zone_shapes=lambda x: x.unionByName(rows))
    known = Q.zone_join(spark, f"{data_dir}/sf0.001").count()
    assert Q.zone_join(spark, folder).where("zone_id <> 903").count() == known
