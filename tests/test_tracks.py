"""Impossible movements and skewed partitions on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import tracks as T

SCHEMA = "mmsi int, datetime timestamp_ntz, longitude double, latitude double"


def at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 12) + dt.timedelta(hours=hours)


def test_jumps_are_there_and_back_and_skip_invalid_positions(spark):
    rows = [
        (1, at(0), 10.0, 50.0), (1, at(1), 10.1, 50.0), (1, at(1.5), 181.0, 91.0), (1, at(2), 20.0, 50.0),
        (1, at(13), 20.0, 50.0), (1, at(14), 10.0, 50.0),
        (2, at(0), 179.9, 0.0), (2, at(1), -179.9, 0.0), (2, at(2), float("nan"), 0.0), (3, at(0), 0.0, 0.0),
    ]
    got = sorted(T.track_jumps(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [(r["mmsi"], r["from_datetime"], r["to_datetime"]) for r in got] == [(1, at(1), at(2)), (1, at(13), at(14))]
    assert got[1]["metres"] == pytest.approx(713_881, rel=1e-3)
    assert got[1]["knots"] == pytest.approx(got[1]["metres"] / 1852)


def test_pairs_follow_each_other_across_days(spark):
    times = [0, 1, 11.5, 12, 12.5, 90, 91]
    df = spark.createDataFrame([(5, at(t), 0.0, 0.0) for t in times], SCHEMA)
    got = sorted((r["a"]["datetime"], r["b"]["datetime"]) for r in T.report_pairs(df).collect())
    assert got == [(at(a), at(b)) for a, b in zip(times, times[1:])]
