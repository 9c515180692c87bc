"""Visits, encounters, traffic density, corrections in context and kept history, against plain
code over small made-up tracks."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tidemark.functions.timeparts import DAY
from tidemark.operators import corrections, encounters, history, tracks
from tidemark.sources.store import PositionTable
from tidemark.sources.zones import zones_load
from tidemark.schema import FIX_SCHEMA, TABLE_COLUMNS, TABLE_SCHEMA

SCHEMA = "mmsi int, datetime timestamp_ntz, longitude double, latitude double"
START = dt.datetime(2024, 3, 1, 12)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def zone(spark, *boxes):
    rows = [(k, f"SRID=4326;POLYGON(({a} {c}, {b} {c}, {b} {d}, {a} {d}, {a} {c}))", None) for k, (a, b, c, d) in enumerate(boxes)]
    return zones_load(spark.createDataFrame(rows, "zone_id long, ewkt string, note string"))


def metres(a, b):
    x1, y1, x2, y2 = map(math.radians, (*a, *b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * tracks.EARTH_METRES * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("reach, seconds, crowd", [(3704.0, 600, 5000), (3704.0, 600, 7), (250_000.0, 5000, 40), (0.001, 0, 5000), (3e7, 60, 5000)])
def test_encounters_equal_all_pairs(spark, reach, seconds, crowd):
    draw, rows = random.Random(5), []
    for k in range(700):
        x, y = draw.choice([(180, 10), (-180, 10), (0, 89.97), (20, -89.99), (7.0, 53.0), (7.0, 53.0), (7.0, 53.0)])  # the last is a busy port
        x += draw.gauss(0, 0.03 if abs(y) < 80 else 60)
        rows.append((draw.randint(1, 40), at(11.9 + round(draw.random() * 2, 3)), (x + 180) % 360 - 180, max(-90.0, min(90.0, y + draw.gauss(0, 0.02)))))
    rows = list({r[:2]: r for r in rows}.values())
    rows += [(1, at(12), float("nan"), 1.0), (2, at(12), 181.0, 91.0), (50, at(12), 180.0, 0.0), (51, at(12), -180.0, 0.0)]
    want = defaultdict(list)
    for a, b in combinations([r for r in rows if abs(r[2]) <= 180 and abs(r[3]) <= 90], 2):
        if a[0] != b[0] and abs((a[1] - b[1]).total_seconds()) <= seconds and (far := metres(a[2:], b[2:])) <= reach:
            want[(*sorted((a[0], b[0])), min(a[1], b[1]).date())].append(far)
    got = {(r.mmsi_a, r.mmsi_b, r.day): (r.meetings, r.min_metres) for r in encounters.vessel_encounters(spark.createDataFrame(rows, SCHEMA), reach, seconds, crowd).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    for k, far in want.items():
        assert got[k][0] == len(far) and got[k][1] == pytest.approx(min(far), abs=1e-6)


def test_hours_of_all_cells_add_up_to_the_counted_time(spark):
    draw = random.Random(6)
    rows = [(v, at(k * 0.3 + v / 100), draw.choice([0.125, 0.5, -0.25, draw.uniform(-1, 1)]), draw.choice([0.0, 0.125, draw.uniform(-1, 1)])) for v in range(5) for k in range(200)]
    rows += [(1, at(100), 1.0, 1.0), (1, at(102), 1.0, 1.0), (9, at(1), 3.0, 3.0)]
    cells = tracks.traffic_density(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(c.hours for c in cells) == pytest.approx(5 * 199 * 0.3, abs=1e-3)
    still = [(1, at(0), 0.125, -0.125), (1, at(0.5), 0.125, -0.125), (2, at(0), 0.05, 0.0625), (2, at(1), 0.3, 0.0625)]
    got = {(c.cell_x, c.cell_y): (round(c.hours, 6), c.vessels) for c in tracks.traffic_density(spark.createDataFrame(still, SCHEMA)).collect()}
    assert got == {(1, -1): (0.5, 1), (0, 0): (0.3, 1), (1, 0): (0.5, 1), (2, 0): (0.2, 1)}


def stored(spark, rows):
    """Rows of vessel, time and speed as stored reports in day partitions."""
    frame = spark.createDataFrame(
        [(f"{m}-{t}", m, t, x, DAY.start_of(t), DAY.shift(DAY.start_of(t), 1)) for m, t, x in rows],
        "uuid string, mmsi int, datetime timestamp_ntz, longitude double, p_start timestamp_ntz, p_end timestamp_ntz",
    ).selectExpr("*", "longitude AS latitude", "longitude AS speedOverGroundInKnots")
    empty = spark.createDataFrame([], TABLE_SCHEMA)
    return empty.unionByName(frame, allowMissingColumns=True).select(*TABLE_COLUMNS)


def test_context_reads_only_the_days_around_corrections(spark, scratch):
    rows = [(m, at(k / 2), float(k)) for m in (1, 2) for k in range(240)]
    table = PositionTable.create(spark, f"{scratch}/table", stored(spark, rows))
    for (start, _), folder in table.partition_paths().items():
        if start.day > 2:  # whoever reads the other days fails
            for name, _ in table.fs.files(folder):
                (path := f"{folder.removeprefix('file:')}/{name}") and open(path, "wb").write(b"no parquet")
    fixes = [(1, 1, at(12.25)), (2, 1, at(12.25)), (3, 2, at(20)), (4, 2, None), (5, 9, at(20))]
    fixes = spark.createDataFrame([(k, START, m, t) for k, m, t in fixes], "fix_id long, fixed_at timestamp, mmsi int, datetime timestamp_ntz")
    fixes = spark.createDataFrame([], FIX_SCHEMA).unionByName(fixes, allowMissingColumns=True)
    got = sorted((r.fix_id, r.datetime, r.offset_seconds) for r in corrections.correction_context(table.read(), fixes, partitions=table.partitions_df()).collect())
    near = [(at(11.5), -2700.0), (at(12), -900.0), (at(12.5), 900.0), (at(13), 2700.0)]
    assert got == [(k, *n) for k in (1, 2) for n in near] + [(3, at(20 + h), 3600 * h) for h in (-1, -0.5, 0, 0.5, 1)]


def test_history_of_several_runs_is_that_of_one(spark, scratch):
    table = stored(spark, [(m, at(k / 2), float(k)) for m in (1, 2) for k in range(m * 240)]).cache()
    days = [dt.timedelta(days=d) for d in (9, 11, 14)]
    left = table
    for as_of in days:
        history.expire_into_history(left, START + as_of, f"{scratch}/steps")  # stopped before its partitions went
        left = history.expire_into_history(left, START + as_of, f"{scratch}/steps")
    once = history.expire_into_history(table, START + days[-1], f"{scratch}/once")
    steps, whole = (sorted(history.read_history(spark, f"{scratch}/{p}").collect()) for p in ("steps", "once"))
    assert steps == whole and left.count() == once.count()
    assert sum(r.reports for r in whole) == table.count() - once.count() > 0
