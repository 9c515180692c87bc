"""Daily summaries against exact answers, thinned tracks against their laws, and the corrected feed
against a join of whole tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from tidemark.operators import simplify, spatial, summaries
from tidemark.plans import queries as Q

START = dt.datetime(2024, 3, 1)


def test_speeds_rank_as_exactly_sorted_ones(spark):
    draw = random.Random(1)
    rows = [(START + dt.timedelta(hours=24 * draw.randrange(4)), 0.01, 0.01, draw.choice([0.0, 3.5, draw.lognormvariate(2, 0.7)])) for _ in range(40_000)]
    rows += [(START, 0.2, 0.01, 7.0), (START, 0.2, 0.01, None), (START, 0.2, 0.01, float("nan")), (START, 0.2, 0.01, 102.3), (START, 0.2, 0.01, -1.0), (START, 181.0, 91.0, 5.0)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz, longitude double, latitude double, speedOverGroundInKnots double")
    days = [summaries.daily_speeds(df.where(f"day(datetime) = {d}")) for d in (1, 2, 3, 4)]
    got = {r.cell_x: r for r in summaries.usual_speeds(days[0].union(days[1]).union(days[2]).union(days[3])).collect()}
    assert set(got) == {0, 1} and tuple(got[1])[3:] == (1, 7.0, 7.0, 7.0)
    speeds = np.array([r[3] for r in rows[:40_000] if r[3] < 102.3])
    assert got[0].reports == len(speeds) and got[0].p05 <= got[0].p50 <= got[0].p95
    for name, q in summaries.QUANTILES.items():
        assert got[0][name] in speeds and (speeds < got[0][name]).mean() <= q + 0.02 and (speeds <= got[0][name]).mean() >= q - 0.02


def test_shared_vessels_of_any_period(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    reports, zones = Q.store(spark, folder), Q.zones(spark, folder)
    days = summaries.daily_zone_vessels(reports, zones).cache()
    inside = {(r.zone_id, r.day, r.mmsi) for r in spatial.zone_join(reports, zones).selectExpr("zone_id", "date(datetime) day", "mmsi").distinct().collect()}
    between = sorted({d for _, d, _ in inside})
    ids = sorted(r.zone_id for r in zones.collect())
    for first, last in ((None, None), (between[2], between[4])):
        sets = {z: {m for y, d, m in inside if y == z and (first or d) <= d <= (last or d)} for z in ids}
        got = {(r.zone_a, r.zone_b): r for r in summaries.zone_shared_vessels(days, zones, first, last).collect()}
        assert set(got) == set(combinations(ids, 2))
        for (a, b), r in got.items():
            either, both = len(sets[a] | sets[b]), len(sets[a] & sets[b])
            assert abs(r.either_est - either) <= 0.05 * either and abs(r.both_est - both) <= 0.05 * either


@pytest.mark.parametrize("tolerance", [0.0, 100.0, 3000.0])
def test_thinned_tracks_stay_within_the_tolerance(tolerance):
    draw = random.Random(2)
    for n in (1, 2, 3, 400):
        t = np.cumsum([draw.randint(1, 10**9) for _ in range(n)])
        x, y = (np.cumsum([draw.choice([0, 0, 0, 1, draw.gauss(0, 1)]) * 0.003 for _ in range(n)]) for _ in "xy")
        kept = simplify.kept_reports(t, x, y, tolerance)
        assert {0, n - 1} <= set(kept) and kept == sorted(set(kept))
        for a, b in zip(kept, kept[1:]):
            assert simplify._errors(t, x, y, a, b).max(initial=0) <= tolerance
        for a, _, b in zip(kept, kept[1:], kept[2:]):
            assert simplify._errors(t, x, y, a, b).max() > tolerance
        assert tolerance < 3000 or n < 400 or len(kept) < 40


def test_thinning_keeps_the_ends_of_every_day(spark, data_dir):
    reports = Q.store(spark, f"{data_dir}/sf0.001")
    thin = {(r.mmsi, r.datetime) for r in simplify.track_simplify(reports).collect()}
    ends = reports.where("longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90").groupBy("mmsi", "p_start").agg({"datetime": "min"}).count()
    assert ends <= len(thin) <= reports.count() and thin <= {(r.mmsi, r.datetime) for r in reports.collect()}
