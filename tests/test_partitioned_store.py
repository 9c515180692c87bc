"""Registered lookups over a partitioned store, and running views."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tidemark.plans import queries as Q
from tidemark.sources.store import PositionTable


@pytest.fixture(scope="module")
def partitioned(spark, data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    PositionTable.create(spark, f"{folder}/position_store.parquet", Q.store(spark, f"{data_dir}/sf0.001"))
    return str(folder)


@pytest.mark.parametrize("query", [Q.time_range, Q.report_at_instant, Q.rows_in_partitions, Q.vessel_track])
def test_lookups_read_only_matching_folders(spark, data_dir, partitioned, query):
    got, snapshot = query(spark, partitioned), query(spark, f"{data_dir}/sf0.001")
    assert sorted(map(str, got.collect())) == sorted(map(str, snapshot.collect()))
    if query is not Q.vessel_track:  # its rows come from a stored result
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*p_(start|end)", plan), plan


def test_inventory_of_a_partitioned_store(spark, partitioned):
    rows = Q.partition_inventory(spark, partitioned).collect()
    assert len(rows) == len(PositionTable(spark, f"{partitioned}/position_store.parquet").partitions())


def test_ingest_on_top_of_stored_reports_writes_only_new_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    added, stored = Q.report_ingest(spark, folder), Q.store(spark, folder)
    assert added.count() > 0 and added.join(stored, ["mmsi", "datetime"]).count() == 0
    assert added.select("mmsi", "datetime").distinct().count() == added.count()
