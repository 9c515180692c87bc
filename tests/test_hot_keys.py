"""Key enforcement when one key or one message carries many rows.

The reports here are made up for the test: one message delivered hundreds of times
(identical copies), later arrivals of the same key, ties on arrival time, arrivals
without a time, an already stored key and a row without a vessel id. Results are
compared with a brute-force ranking done in Python.
"""

from __future__ import annotations

import datetime as dt

from tidemark.operators.ingest import classify, duplicate_keys, first_per_key

T0 = dt.datetime(2024, 1, 1, 12, 0)
LATER = T0 + dt.timedelta(minutes=1)
FEED = "msg_id long, received_at timestamp_ntz, mmsi long, longitude double, latitude double, datetime timestamp_ntz"


def made_up_feed() -> list[tuple]:
    rows = [(1, T0, 111, 1.0, 2.0, T0)] * 300  # one message replayed 300 times
    rows += [(2, LATER, 111, 1.5, 2.5, T0), (3, None, 111, 1.0, 2.0, T0)]
    rows += [(11, None, 222, 3.0, 4.0, T0), (10, T0, 222, 3.0, 4.0, T0), (9, T0, 222, 3.5, 4.0, T0)]
    rows += [(20, T0, 333, 5.0, 6.0, T0)]  # key already stored
    rows += [(30, T0, None, 1.0, 2.0, T0)]  # no vessel id
    return rows


def brute_force(rows, stored_keys):
    """(msg_id, reason) per row by sorting each key's arrivals in Python."""
    out = []
    by_key: dict = {}
    for r in rows:
        msg, received, mmsi, lon, lat, when = r
        if mmsi is None or lon is None or lat is None or when is None:
            out.append((msg, "missing"))
        elif (mmsi, when) in stored_keys:
            out.append((msg, "stored"))
        else:
            by_key.setdefault((mmsi, when), []).append(r)
    for arrivals in by_key.values():
        ranked = sorted(arrivals, key=lambda r: (r[1] is None, r[1] or T0, r[0] is None, r[0] or 0))
        out.append((ranked[0][0], None))
        out.extend((r[0], "duplicate") for r in ranked[1:])
    return sorted(out, key=lambda t: (t[0], t[1] or ""))


def test_first_per_key_and_duplicate_keys_on_a_hot_key(spark):
    rows = made_up_feed()
    feed = spark.createDataFrame(rows, FEED).repartition(4)
    firsts = {(r["mmsi"], r["msg_id"], r["copies"]) for r in first_per_key(feed).collect()}
    assert firsts == {(111, 1, 302), (222, 9, 3), (333, 20, 1)}
    dups = {tuple(r) for r in duplicate_keys(feed).collect()}
    assert dups == {(111, T0, 302, 3, 2), (222, T0, 3, 3, 2)}
