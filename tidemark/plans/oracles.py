"""Reference SQL (DuckDB dialect) for queries whose result can be stated exactly.

Each statement runs over the tables registered as views under their own names
(``feed_reports``, ``position_store``, ``report_fixes``, ``zone_shapes``) and must
return the same rows as the query of the same name with its default parameters. They
restate the rules independently of the Spark plans (plain joins, windows and
aggregates, the polygon test as a crossing count over an edge table) and serve as
tests. Queries with random values (generated uuids, run times) or estimates have no
entry.
"""

from __future__ import annotations

from tidemark.schema import FIX_FIELDS, STORED_COLUMNS

_COLS = ", ".join(STORED_COLUMNS)
_NUM = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

# The store's clock: five minutes past the end of its newest partition.
CLOCK = "clock AS (SELECT max(p_end) + INTERVAL 5 MINUTE AS t FROM position_store)"

ZONES = rf"""
z1 AS (
  SELECT zone_id, note, ewkt,
         regexp_matches(ewkt, '^\s*(?i:SRID)\s*=') AS has_srid,
         regexp_extract(ewkt, '^\s*(?i:SRID)\s*=\s*([^;]*?)\s*;', 1) AS srid_txt,
         regexp_replace(ewkt, '^\s*(?i:SRID)\s*=[^;]*;', '') AS body
  FROM zone_shapes),
z2 AS (
  SELECT *, upper(regexp_extract(body, '^\s*([A-Za-z_]+)', 1)) AS gtype,
         regexp_matches(body, '^\s*(?i:POLYGON)\s*\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\)\s*$') AS structured,
         list_transform(regexp_extract_all(body, '\(([^()]*)\)', 1),
             lambda r: list_transform(string_split_regex(trim(r), '\s*,\s*'),
                 lambda p: string_split_regex(trim(p), '\s+'))) AS tokens
  FROM z1),
z3 AS (
  SELECT *,
         list_bool_and(list_transform(tokens, lambda r: list_bool_and(list_transform(r,
             lambda p: len(p) = 2 AND regexp_full_match(p[1], '{_NUM}') AND regexp_full_match(p[2], '{_NUM}'))))) AS numeric,
         list_transform(tokens, lambda r: list_transform(r,
             lambda p: {{'x': TRY_CAST(p[1] AS DOUBLE), 'y': TRY_CAST(p[2] AS DOUBLE)}})) AS rings
  FROM z2),
zparsed AS (
  SELECT zone_id, note, rings,
         CASE WHEN ewkt IS NULL THEN 'null'
              WHEN NOT has_srid OR srid_txt <> '4326' THEN 'bad_srid'
              WHEN gtype <> 'POLYGON' THEN 'not_polygon'
              WHEN NOT structured THEN 'unparsable'
              WHEN list_bool_or(list_transform(tokens, lambda r: len(r) < 4)) THEN 'open_ring'
              WHEN NOT numeric THEN 'unparsable'
              WHEN NOT list_bool_and(list_transform(rings, lambda r: r[1] = r[-1])) THEN 'open_ring'
         END AS reason
  FROM z3),
zones_ok AS (
  SELECT zone_id, note, rings,
         list_min(list_transform(rings[1], lambda p: p.x)) AS xmin,
         list_min(list_transform(rings[1], lambda p: p.y)) AS ymin,
         list_max(list_transform(rings[1], lambda p: p.x)) AS xmax,
         list_max(list_transform(rings[1], lambda p: p.y)) AS ymax
  FROM zparsed WHERE reason IS NULL),
zring AS (SELECT zone_id, unnest(rings) AS r FROM zones_ok),
zone_edges AS (
  SELECT zone_id, e.ax, e.ay, e.bx, e.by FROM (
    SELECT zone_id, unnest(list_transform(range(1, len(r)),
        lambda i: {{'ax': r[i].x, 'ay': r[i].y, 'bx': r[i + 1].x, 'by': r[i + 1].y}})) AS e
    FROM zring))"""


def _inside(points: str, ids: str, zone_filter: str = "", name: str = "inside") -> str:
    """CTEs ending in ``name(ids..., zone_id)``: points of ``points`` inside each zone."""
    cross = "((e.bx - e.ax) * (c.latitude - e.ay) - (e.by - e.ay) * (c.longitude - e.ax))"
    id_list = ", ".join(f"c.{i.strip()}" for i in ids.split(","))
    return f"""
{name}_cand AS (
  SELECT p.*, z.zone_id FROM {points} p JOIN zones_ok z
    ON NOT isnan(p.longitude) AND NOT isnan(p.latitude)
   AND p.longitude BETWEEN z.xmin AND z.xmax AND p.latitude BETWEEN z.ymin AND z.ymax {zone_filter}),
{name}_tested AS (
  SELECT {id_list}, c.zone_id,
         bool_or({cross} = 0 AND c.longitude BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                 AND c.latitude BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS on_edge,
         sum(CASE WHEN ((e.ay > c.latitude) <> (e.by > c.latitude)) AND (({cross} > 0) = (e.by > e.ay))
                  THEN 1 ELSE 0 END) AS crossings
  FROM {name}_cand c JOIN zone_edges e USING (zone_id) GROUP BY ALL),
{name} AS (SELECT {ids}, zone_id FROM {name}_tested WHERE on_edge OR crossings % 2 = 1)"""


# Feed rows judged as the insert job does, and the accepted rows with their bounds.
ACCEPTED = f"""
fconf AS (SELECT *, TRY_CAST(mmsi AS INTEGER) AS mi FROM feed_reports),
fpre AS (
  SELECT *, CASE WHEN mmsi IS NOT NULL AND mi IS NULL THEN 'bad_value'
                 WHEN mmsi IS NULL OR longitude IS NULL OR latitude IS NULL OR datetime IS NULL THEN 'missing'
            END AS pre
  FROM fconf),
fvalid AS (
  SELECT *, EXISTS (SELECT 1 FROM position_store s WHERE s.mmsi = fpre.mi AND s.datetime = fpre.datetime) AS st,
         row_number() OVER (PARTITION BY mi, datetime ORDER BY received_at, msg_id) AS rn
  FROM fpre WHERE pre IS NULL),
rejects AS (
  SELECT msg_id, pre AS reason FROM fpre WHERE pre IS NOT NULL
  UNION ALL
  SELECT msg_id, CASE WHEN st THEN 'stored' ELSE 'duplicate' END FROM fvalid WHERE st OR rn > 1),
parts AS (SELECT DISTINCT p_start, p_end FROM position_store WHERE p_end > p_start),
acc0 AS (SELECT * REPLACE (mi AS mmsi) FROM fvalid WHERE NOT st AND rn = 1),
acc_hit AS (
  SELECT a.msg_id, p.p_start, p.p_end,
         row_number() OVER (PARTITION BY a.msg_id ORDER BY p.p_end - p.p_start DESC, p.p_start) AS k
  FROM acc0 a JOIN parts p ON p.p_start <= a.datetime AND a.datetime < p.p_end),
acc AS (
  SELECT a.*, coalesce(h.p_start, date_trunc('hour', a.datetime)) AS p_start,
         coalesce(h.p_end, date_trunc('hour', a.datetime) + INTERVAL 1 HOUR) AS p_end,
         h.msg_id IS NOT NULL AS existing
  FROM acc0 a LEFT JOIN (SELECT * FROM acc_hit WHERE k = 1) h USING (msg_id))"""

# Rows of the store inside zone 1 or outside it (known coordinates only).
STORE_ZONE1 = _inside("position_store", "uuid", "AND z.zone_id = 1", "in1") + """,
out1 AS (
  SELECT s.uuid FROM position_store s
  WHERE EXISTS (SELECT 1 FROM zones_ok WHERE zone_id = 1)
    AND s.longitude IS NOT NULL AND s.latitude IS NOT NULL
    AND s.uuid NOT IN (SELECT uuid FROM in1))"""

_CLEAN_CUT = "(SELECT date_trunc('hour', t) - INTERVAL 1 HOUR FROM clock)"
_EXPIRE_CUT = "(SELECT t - INTERVAL 7 DAY FROM clock)"
_MERGE_CUT = "(SELECT t - INTERVAL 2 DAY FROM clock)"
_DAY = "(SELECT date_trunc('day', t) FROM clock)"
_BUSIEST = "(SELECT mmsi FROM position_store GROUP BY mmsi ORDER BY count(*) DESC, mmsi LIMIT 1)"
_BBOX = (
    "NOT isnan(longitude) AND NOT isnan(latitude) AND longitude BETWEEN -9.75 AND -5.5 "
    "AND latitude BETWEEN 35.6 AND 37.45"
)

_MEMBERS = f"""
pr AS (SELECT p_start, p_end, count(*) AS rows FROM position_store GROUP BY ALL),
members AS (
  SELECT p_start, p_end, date_trunc('day', p_start) AS g_start,
         date_trunc('day', p_start) + INTERVAL 1 DAY AS g_end, rows
  FROM pr WHERE p_end < p_start + INTERVAL 1 DAY AND date_trunc('day', p_start) < {_MERGE_CUT})"""

_COMPACTED = f"""
compacted AS (
  SELECT s.* REPLACE (coalesce(m.g_start, s.p_start) AS p_start, coalesce(m.g_end, s.p_end) AS p_end)
  FROM position_store s LEFT JOIN members m USING (p_start, p_end))"""

_CLEANED = f"""
cleaned AS (
  SELECT * FROM position_store
  WHERE NOT (p_end <= {_CLEAN_CUT} AND uuid IN (SELECT uuid FROM out1)))"""

_MAINTAINED = f"""
kept AS (
  SELECT * FROM position_store
  WHERE p_end >= {_EXPIRE_CUT} AND NOT (p_end <= {_CLEAN_CUT} AND uuid IN (SELECT uuid FROM out1))),
kpr AS (SELECT p_start, p_end FROM position_store WHERE p_end >= {_EXPIRE_CUT} GROUP BY ALL),
kmembers AS (
  SELECT p_start, p_end, date_trunc('day', p_start) AS g_start, date_trunc('day', p_start) + INTERVAL 1 DAY AS g_end
  FROM kpr WHERE p_end < p_start + INTERVAL 1 DAY AND date_trunc('day', p_start) < {_MERGE_CUT}),
maintained AS (
  SELECT k.* REPLACE (coalesce(m.g_start, k.p_start) AS p_start, coalesce(m.g_end, k.p_end) AS p_end)
  FROM kept k LEFT JOIN kmembers m USING (p_start, p_end))"""

_FIX_FIELDS = [
    "longitude", "latitude", "speedOverGroundInKnots", "courseOverGroundInDegrees",
    "draughtInMeters", "navigationalStatus", "destination", "estimatedTimeOfArrival",
]


def _corrected_select() -> str:
    cols = []
    for c in STORED_COLUMNS:
        if c in _FIX_FIELDS:
            cols.append(f"coalesce(f_{c}, s.{c}) AS {c}")
        elif c == "shape":
            cols.append(
                "CASE WHEN n IS NULL THEN s.shape ELSE {'x': coalesce(f_longitude, s.longitude), "
                "'y': coalesce(f_latitude, s.latitude), 'srid': 4326} END AS shape"
            )
        else:
            cols.append(f"s.{c}")
    return ", ".join(cols) + ", s.p_start, s.p_end"


_FIXAGG = "fixagg AS (SELECT mmsi, datetime, count(*) AS n, " + ", ".join(
    f"arg_max({c}, (fixed_at, fix_id)) FILTER (WHERE {c} IS NOT NULL) AS f_{c}" for c in _FIX_FIELDS
) + " FROM report_fixes WHERE datetime IS NOT NULL GROUP BY mmsi, datetime)"

_STATIC = ["name", "vesselCallSign", "imo", "vesselType", "draughtInMeters", "destination"]

_REPORT_CASES = """
  CASE WHEN b.p_end IS NOT NULL AND b.p_end < {exp} THEN 'expired'
       WHEN b.p_end IS NOT NULL AND m.p_start IS NOT NULL THEN 'merged'
       WHEN b.p_end IS NOT NULL AND a.p_end IS NULL THEN 'removed'
       WHEN b.p_end IS NULL THEN 'created'
       WHEN coalesce(b.rows, 0) <> coalesce(a.rows, 0) THEN 'changed'
       ELSE 'unchanged' END"""

SQL: dict[str, str] = {
    "positions_conform": f"""
SELECT {", ".join("TRY_CAST(mmsi AS INTEGER) AS mmsi" if c == "mmsi" else c for c in STORED_COLUMNS)},
       msg_id, (mmsi IS NULL OR TRY_CAST(mmsi AS INTEGER) IS NOT NULL) AS conform_ok
FROM feed_reports""",
    "point_from_lonlat": """
SELECT msg_id, CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
                    THEN {'x': longitude, 'y': latitude, 'srid': 4326} ELSE shape END AS shape
FROM feed_reports""",
    "audit_defaults": """
SELECT msg_id, coalesce(inserted, (SELECT max(received_at) FROM feed_reports)) AS inserted,
       coalesce(updated, (SELECT max(received_at) FROM feed_reports)) AS updated
FROM feed_reports""",
    "required_check": """
SELECT msg_id, missing IS NULL AS ok, missing FROM (
  SELECT msg_id, nullif(concat_ws(',', CASE WHEN mmsi IS NULL THEN 'mmsi' END,
      CASE WHEN longitude IS NULL THEN 'longitude' END, CASE WHEN latitude IS NULL THEN 'latitude' END,
      CASE WHEN datetime IS NULL THEN 'datetime' END), '') AS missing
  FROM feed_reports)""",
    "first_per_key": """
WITH v AS (
  SELECT * FROM feed_reports
  WHERE mmsi IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND datetime IS NOT NULL
    AND mmsi BETWEEN -2147483648 AND 2147483647),
r AS (SELECT *, row_number() OVER (PARTITION BY mmsi, datetime ORDER BY received_at, msg_id) AS rn,
             count(*) OVER (PARTITION BY mmsi, datetime) AS copies FROM v)
SELECT mmsi, datetime, msg_id, longitude, latitude, copies FROM r WHERE rn = 1""",
    "key_conflicts": """
WITH k AS (
  SELECT mmsi, datetime, count(*) AS feed_rows FROM feed_reports
  WHERE mmsi IS NOT NULL AND datetime IS NOT NULL AND mmsi BETWEEN -2147483648 AND 2147483647
  GROUP BY mmsi, datetime)
SELECT k.mmsi, k.datetime,
       EXISTS (SELECT 1 FROM position_store s WHERE s.mmsi = k.mmsi AND s.datetime = k.datetime) AS stored,
       k.feed_rows
FROM k""",
    "duplicate_keys": """
SELECT mmsi, datetime, count(*) AS rows, count(DISTINCT msg_id) AS messages,
       count(DISTINCT {'lon': longitude, 'lat': latitude}) AS variants
FROM feed_reports WHERE mmsi IS NOT NULL AND datetime IS NOT NULL
GROUP BY mmsi, datetime HAVING count(*) > 1""",
    "replayed_messages": """
SELECT msg_id, count(*) AS copies, any_value(mmsi) AS mmsi, any_value(datetime) AS datetime
FROM feed_reports GROUP BY msg_id HAVING count(*) >= 2""",
    "report_rejects": f"WITH {ACCEPTED} SELECT msg_id, reason FROM rejects",
    "strict_ingest": f"""WITH {ACCEPTED}
SELECT (SELECT count(*) FROM rejects) AS rejected,
       CASE WHEN (SELECT count(*) FROM rejects) = 0 THEN (SELECT count(*) FROM acc) ELSE 0 END AS written""",
    "ingest_report": f"""WITH {ACCEPTED}
SELECT p_start, p_end, count(*) AS appended, bool_or(existing) AS existing FROM acc GROUP BY p_start, p_end""",
    "late_arrival_routing": """
WITH m AS (SELECT msg_id, any_value(datetime) AS datetime FROM feed_reports WHERE datetime IS NOT NULL GROUP BY msg_id),
parts AS (SELECT DISTINCT p_start, p_end FROM position_store WHERE p_end > p_start),
hits AS (
  SELECT m.msg_id, p.p_start, p.p_end,
         row_number() OVER (PARTITION BY m.msg_id ORDER BY p.p_end - p.p_start DESC, p.p_start) AS k
  FROM m JOIN parts p ON p.p_start <= m.datetime AND m.datetime < p.p_end)
SELECT m.msg_id, m.datetime, coalesce(h.p_start, date_trunc('hour', m.datetime)) AS p_start,
       coalesce(h.p_end, date_trunc('hour', m.datetime) + INTERVAL 1 HOUR) AS p_end,
       h.msg_id IS NOT NULL AS existing
FROM m LEFT JOIN (SELECT * FROM hits WHERE k = 1) h USING (msg_id)""",
    "positions_scan": "SELECT * FROM position_store",
    "time_range": f"""WITH {CLOCK}
SELECT * FROM position_store WHERE datetime >= {_DAY} - INTERVAL 3 DAY AND datetime < {_DAY} + INTERVAL 6 HOUR""",
    "vessel_lookup": """
SELECT * FROM position_store WHERE mmsi IN (
  SELECT mmsi FROM position_store GROUP BY mmsi ORDER BY count(*) DESC, mmsi LIMIT 3)""",
    "key_lookup": """
SELECT * FROM position_store s WHERE EXISTS (
  SELECT 1 FROM report_fixes f WHERE f.datetime IS NOT NULL AND f.mmsi = s.mmsi AND f.datetime = s.datetime)""",
    "report_at_instant": """
SELECT s.* FROM position_store s
JOIN (SELECT mmsi, datetime FROM position_store ORDER BY datetime DESC, mmsi LIMIT 1) k USING (mmsi, datetime)""",
    "bbox_filter": f"SELECT uuid, mmsi, datetime, longitude, latitude FROM position_store WHERE {_BBOX}",
    "latest_reports": """
SELECT CAST(row_number() OVER (ORDER BY datetime DESC, mmsi) AS INTEGER) AS rank, *
FROM position_store ORDER BY datetime DESC, mmsi LIMIT 10""",
    "latest_in_bbox": f"""
SELECT CAST(row_number() OVER (ORDER BY datetime DESC, mmsi) AS INTEGER) AS rank, uuid, mmsi, datetime, longitude, latitude
FROM position_store WHERE {_BBOX} ORDER BY datetime DESC, mmsi LIMIT 10""",
    "latest_per_vessel": """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY datetime DESC) AS r FROM position_store) WHERE r = 1""",
    "vessel_track": f"""WITH {CLOCK}
SELECT CAST(row_number() OVER (ORDER BY datetime) AS INTEGER) AS seq, datetime, longitude, latitude,
       speedOverGroundInKnots, courseOverGroundInDegrees, headingInDegrees, p_start, p_end
FROM position_store
WHERE mmsi = {_BUSIEST} AND datetime >= {_DAY} - INTERVAL 3 DAY AND datetime < {_DAY} + INTERVAL 6 HOUR""",
    "vessel_static_latest": "SELECT mmsi, max(datetime) AS last_seen, "
    + ", ".join(f"arg_max({c}, datetime) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _STATIC)
    + " FROM position_store GROUP BY mmsi",
    "zones_load": f"""WITH {ZONES}
SELECT zone_id, {{'rings': rings, 'xmin': xmin, 'ymin': ymin, 'xmax': xmax, 'ymax': ymax, 'srid': 4326}} AS shape, note
FROM zones_ok""",
    "zone_rejects": f"WITH {ZONES} SELECT zone_id, reason FROM zparsed WHERE reason IS NOT NULL",
    "polygon_filter": f"""WITH {ZONES}, {_inside("position_store", "uuid", "AND z.zone_id = 3")}
SELECT s.uuid, s.mmsi, s.datetime, s.longitude, s.latitude FROM position_store s JOIN inside USING (uuid)""",
    "outside_zone": f"""WITH {ZONES}, {STORE_ZONE1}
SELECT s.uuid, s.mmsi, s.datetime, s.longitude, s.latitude, s.p_start, s.p_end
FROM position_store s JOIN out1 USING (uuid)""",
    "partition_skew": """
WITH v AS (SELECT p_start, p_end, mmsi, count(*) AS n FROM position_store GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY p_start, p_end ORDER BY n DESC, mmsi) AS r,
             sum(n) OVER (PARTITION BY p_start, p_end) AS total FROM v)
SELECT p_start, p_end, CAST(total AS BIGINT) AS rows, mmsi AS top_mmsi, n AS top_rows, n / total AS share
FROM r WHERE r = 1""",
    "vessel_gap_report": """
WITH p AS (
  SELECT mmsi, lag(datetime) OVER w AS gap_start, datetime AS gap_end,
         lag(longitude) OVER w AS start_longitude, lag(latitude) OVER w AS start_latitude, longitude, latitude
  FROM position_store WINDOW w AS (PARTITION BY mmsi ORDER BY datetime, longitude, latitude))
SELECT mmsi, gap_start, gap_end, epoch(gap_end - gap_start) AS gap_seconds, start_longitude, start_latitude,
       longitude AS end_longitude, latitude AS end_latitude
FROM p WHERE gap_end - gap_start > INTERVAL 1 HOUR""",
    "zone_dwell_time": f"""WITH {ZONES}, {_inside("position_store", "uuid")},
p AS (SELECT mmsi, uuid, datetime, lead(uuid) OVER w AS next_uuid, lead(datetime) OVER w AS next_datetime
      FROM position_store WINDOW w AS (PARTITION BY mmsi ORDER BY datetime, longitude, latitude)),
stays AS (SELECT p.mmsi, a.zone_id, p.datetime AS a, p.next_datetime AS b
          FROM p JOIN inside a ON a.uuid = p.uuid JOIN inside b ON b.uuid = p.next_uuid AND b.zone_id = a.zone_id),
days AS (SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS d FROM stays)
SELECT mmsi, zone_id, CAST(d AS DATE) AS day,
       sum(date_diff('microsecond', greatest(a, d), least(b, d + INTERVAL 1 DAY))) / 1e6 AS seconds
FROM days GROUP BY ALL HAVING seconds > 0""",
    "vessel_encounters": """
WITH p AS (SELECT mmsi, datetime, longitude, latitude FROM position_store
           WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, CAST(least(a.datetime, b.datetime) AS DATE) AS day,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
  FROM p a JOIN p b ON b.datetime BETWEEN a.datetime - INTERVAL 600 SECOND AND a.datetime + INTERVAL 600 SECOND
  WHERE a.mmsi < b.mmsi)
SELECT mmsi_a, mmsi_b, day, count(*) AS meetings, min(metres) AS min_metres
FROM pairs WHERE metres <= 3704 GROUP BY ALL""",
    "traffic_density": """
WITH p AS (SELECT mmsi, longitude AS x, latitude AS y, datetime AS t FROM position_store
           WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
m AS (SELECT mmsi, x, y, lead(x) OVER v - x AS dx, lead(y) OVER v - y AS dy, date_diff('microsecond', t, lead(t) OVER v) AS len
      FROM p WINDOW v AS (PARTITION BY mmsi ORDER BY t)),
strips AS (SELECT *, unnest(generate_series(floor(least(x, x + dx) * 8)::BIGINT, floor(greatest(x, x + dx) * 8)::BIGINT)) AS cell_x
           FROM m WHERE len <= 3600000000),
across AS (SELECT *, CASE WHEN dx = 0 THEN 0 ELSE greatest(0, least((cell_x / 8 - x) / dx, ((cell_x + 1) / 8 - x) / dx)) END AS a,
                  CASE WHEN dx = 0 THEN 1 ELSE least(1, greatest((cell_x / 8 - x) / dx, ((cell_x + 1) / 8 - x) / dx)) END AS b FROM strips),
cells AS (SELECT *, unnest(generate_series(floor(least(y + dy * a, y + dy * b) * 8)::BIGINT, floor(greatest(y + dy * a, y + dy * b) * 8)::BIGINT)) AS cell_y
          FROM across WHERE a <= b),
stays AS (SELECT mmsi, cell_x, cell_y,
                 len * (CASE WHEN dy = 0 THEN b ELSE least(b, greatest((cell_y / 8 - y) / dy, ((cell_y + 1) / 8 - y) / dy)) END
                      - CASE WHEN dy = 0 THEN a ELSE greatest(a, least((cell_y / 8 - y) / dy, ((cell_y + 1) / 8 - y) / dy)) END) AS stay FROM cells)
SELECT cell_x, cell_y, sum(stay) / 3.6e9 AS hours, count(DISTINCT mmsi) AS vessels FROM stays WHERE stay >= 1000 GROUP BY ALL""",
    "correction_context": """
SELECT f.fix_id, s.datetime, date_diff('microsecond', f.datetime, s.datetime) / 1e6 AS offset_seconds,
       s.longitude, s.latitude, s.speedOverGroundInKnots, s.courseOverGroundInDegrees
FROM report_fixes f JOIN position_store s
  ON s.mmsi = f.mmsi AND s.datetime BETWEEN f.datetime - INTERVAL 1 HOUR AND f.datetime + INTERVAL 1 HOUR""",
    "retention_history": f"""WITH {CLOCK}
SELECT mmsi, CAST(datetime AS DATE) AS day, count(*) AS reports,
       min(datetime) AS first_datetime, arg_min(longitude, datetime) AS first_longitude, arg_min(latitude, datetime) AS first_latitude,
       max(datetime) AS last_datetime, arg_max(longitude, datetime) AS last_longitude, arg_max(latitude, datetime) AS last_latitude
FROM position_store WHERE p_end < {_EXPIRE_CUT} GROUP BY ALL""",
    "zone_join": f"""WITH {ZONES}, {_inside("position_store", "uuid")}
SELECT s.uuid, s.mmsi, s.datetime, i.zone_id FROM position_store s JOIN inside i USING (uuid)""",
    "zone_vessel_latest": f"""WITH {ZONES}, {_inside("position_store", "uuid")},
t AS (SELECT i.zone_id, s.mmsi, s.datetime, s.longitude, s.latitude,
             row_number() OVER (PARTITION BY i.zone_id, s.mmsi ORDER BY s.datetime DESC) AS r
      FROM position_store s JOIN inside i USING (uuid))
SELECT zone_id, mmsi, datetime, longitude, latitude FROM t WHERE r = 1""",
    "zone_hourly_traffic": f"""WITH {ZONES}, {_inside("position_store", "uuid")}
SELECT i.zone_id, date_trunc('hour', s.datetime) AS hour, count(*) AS reports, count(DISTINCT s.mmsi) AS vessels
FROM position_store s JOIN inside i USING (uuid) GROUP BY ALL""",
    "track_in_zone": f"""WITH {ZONES}, {_inside("position_store", "uuid", "AND z.zone_id = 1")}
SELECT CAST(row_number() OVER (ORDER BY s.datetime) AS INTEGER) AS seq, s.datetime, s.longitude, s.latitude
FROM position_store s JOIN inside USING (uuid) WHERE s.mmsi = {_BUSIEST}""",
    "store_validate": """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY mmsi, datetime) AS k FROM position_store)
SELECT uuid, mmsi, datetime, 'missing' AS "check" FROM s
 WHERE uuid IS NULL OR mmsi IS NULL OR longitude IS NULL OR latitude IS NULL OR datetime IS NULL
    OR inserted IS NULL OR updated IS NULL
UNION ALL SELECT uuid, mmsi, datetime, 'duplicate_key' FROM s WHERE mmsi IS NOT NULL AND datetime IS NOT NULL AND k > 1
UNION ALL SELECT uuid, mmsi, datetime, 'out_of_partition' FROM s WHERE NOT (p_start <= datetime AND datetime < p_end)
UNION ALL SELECT uuid, mmsi, datetime, 'shape_mismatch' FROM s
 WHERE shape IS DISTINCT FROM {'x': longitude, 'y': latitude, 'srid': 4326}""",
    "overlapping_partitions": """
WITH p AS (SELECT DISTINCT p_start, p_end FROM position_store WHERE p_end > p_start)
SELECT a.p_start AS a_start, a.p_end AS a_end, b.p_start AS b_start, b.p_end AS b_end
FROM p a JOIN p b
  ON (a.p_start < b.p_start OR (a.p_start = b.p_start AND a.p_end < b.p_end))
 AND a.p_start < b.p_end AND b.p_start < a.p_end""",
    "daily_vessel_counts": """
SELECT CAST(datetime AS DATE) AS day, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM position_store GROUP BY 1""",
    "cleanable_partitions": f"""WITH {CLOCK}
SELECT p_start, p_end, count(*) AS rows FROM position_store WHERE p_end <= {_CLEAN_CUT} GROUP BY ALL""",
    "rows_in_partitions": f"WITH {CLOCK} SELECT * FROM position_store WHERE p_end <= {_CLEAN_CUT}",
    "expired_partitions": f"""WITH {CLOCK}
SELECT p_start, p_end, count(*) AS rows FROM position_store WHERE p_end < {_EXPIRE_CUT} GROUP BY ALL""",
    "retention_expire": f"WITH {CLOCK} SELECT * FROM position_store WHERE p_end >= {_EXPIRE_CUT}",
    "compaction_members": f"WITH {CLOCK}, {_MEMBERS} SELECT p_start, p_end, g_start, g_end, rows FROM members",
    "compaction_groups": f"""WITH {CLOCK}, {_MEMBERS}
SELECT g_start, g_end, count(*) AS fine_partitions, sum(rows) AS rows FROM members GROUP BY ALL ORDER BY g_start""",
    "compact_partitions": f"WITH {CLOCK}, {_MEMBERS}, {_COMPACTED} SELECT * FROM compacted",
    "compact_archive": f"""WITH {CLOCK}, {_MEMBERS}
SELECT s.* FROM position_store s JOIN members m USING (p_start, p_end)""",
    "geofence_report": f"""WITH {CLOCK}, {ZONES}, {STORE_ZONE1}
SELECT p_start, p_end, count(*) AS rows_before, count(o.uuid) AS rows_deleted, count(*) - count(o.uuid) AS rows_after
FROM position_store s LEFT JOIN out1 o USING (uuid) WHERE p_end <= {_CLEAN_CUT} GROUP BY p_start, p_end""",
    "geofence_clean": f"WITH {CLOCK}, {ZONES}, {STORE_ZONE1}, {_CLEANED} SELECT * FROM cleaned",
    "recluster": f"""WITH {CLOCK}, {ZONES}, {STORE_ZONE1},
g AS (
  SELECT p_start, p_end, count(*) - count(o.uuid) AS rows_after, count(o.uuid) AS rows_deleted
  FROM position_store s LEFT JOIN out1 o USING (uuid) WHERE p_end <= {_CLEAN_CUT} GROUP BY p_start, p_end)
SELECT p_start, p_end, rows_after AS rows FROM g WHERE rows_deleted > 0 AND rows_after > 0""",
    "maintenance_pass": f"WITH {CLOCK}, {ZONES}, {STORE_ZONE1}, {_MAINTAINED} SELECT * FROM maintained",
    "maintenance_report": f"""WITH {CLOCK}, {ZONES}, {STORE_ZONE1}, {_MAINTAINED},
b AS (SELECT p_start, p_end, count(*) AS rows FROM position_store GROUP BY ALL),
a AS (SELECT p_start, p_end, count(*) AS rows FROM maintained GROUP BY ALL),
m AS (SELECT DISTINCT p_start, p_end FROM kept JOIN kmembers USING (p_start, p_end))
SELECT coalesce(b.p_start, a.p_start) AS p_start, coalesce(b.p_end, a.p_end) AS p_end,
       coalesce(b.rows, 0) AS rows_before, coalesce(a.rows, 0) AS rows_after,
       {_REPORT_CASES.format(exp=_EXPIRE_CUT)} AS status
FROM b FULL JOIN a ON a.p_start = b.p_start AND a.p_end = b.p_end
LEFT JOIN m ON m.p_start = b.p_start AND m.p_end = b.p_end""",
    "report_corrections": f"""WITH {_FIXAGG}
SELECT {_corrected_select()} FROM position_store s LEFT JOIN fixagg USING (mmsi, datetime)""",
    "unmatched_fixes": """
SELECT fix_id, CASE WHEN datetime IS NULL THEN 'no_datetime' ELSE 'not_stored' END AS reason
FROM report_fixes f
WHERE datetime IS NULL
   OR NOT EXISTS (SELECT 1 FROM position_store s WHERE s.mmsi = f.mmsi AND s.datetime = f.datetime)""",
    "correction_report": """
WITH k AS (SELECT mmsi, datetime, count(*) AS n FROM report_fixes WHERE datetime IS NOT NULL GROUP BY ALL),
m AS (SELECT s.p_start, s.p_end, s.mmsi, s.datetime, count(*) AS r, any_value(k.n) AS n
      FROM position_store s JOIN k USING (mmsi, datetime) GROUP BY ALL)
SELECT p_start, p_end, sum(r) AS rows_corrected, sum(n) AS fixes_applied FROM m GROUP BY ALL""",
    "positions_append": f"""
SELECT {_COLS}, date_trunc('hour', datetime) AS p_start, date_trunc('hour', datetime) + INTERVAL 1 HOUR AS p_end
FROM position_store""",
}


def oracle_queries() -> dict[str, str]:
    return {k: v.strip() for k, v in SQL.items()}
