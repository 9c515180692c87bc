"""Zone polygons from extended well-known text (EWKT).

A zone is accepted when its text is ``SRID=4326;POLYGON((x y, ...), (...), ...)``:
keywords in any case, free white space around tokens, one or more rings of number
pairs, each ring closed and at least four points long. Parsing is plain column
expressions (regular expressions, ``split`` and higher-order functions); there is no
geometry library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import POLYGON, WGS84

_NUM = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_SRID_HEAD = r"^\s*(?i:SRID)\s*=\s*([^;]*?)\s*;"
_POLYGON_BODY = r"^\s*(?i:POLYGON)\s*\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\)\s*$"

# Reasons a zone row is refused, in the order they are checked.
REJECT_REASONS = ["null", "bad_srid", "not_polygon", "open_ring", "unparsable"]


def parse_zones(zones: DataFrame) -> DataFrame:
    """Parse every zone row: ``zone_id, shape, note, reason`` (reason NULL when loaded)."""
    t = F.col("ewkt")
    has_srid = t.rlike(r"^\s*(?i:SRID)\s*=")
    srid_txt = F.regexp_extract(t, _SRID_HEAD, 1)
    body = F.regexp_replace(t, r"^\s*(?i:SRID)\s*=[^;]*;", "")
    gtype = F.upper(F.regexp_extract(body, r"^\s*([A-Za-z_]+)", 1))
    structured = body.rlike(_POLYGON_BODY)
    ring_texts = F.regexp_extract_all(body, F.lit(r"\(([^()]*)\)"), F.lit(1))
    tokens = F.transform(
        ring_texts, lambda r: F.transform(F.split(F.trim(r), r"\s*,\s*"), lambda p: F.split(F.trim(p), r"\s+"))
    )
    numeric = F.forall(
        tokens,
        lambda r: F.forall(
            r,
            lambda p: (F.size(p) == 2) & p[0].rlike("^" + _NUM + "$") & p[1].rlike("^" + _NUM + "$"),
        ),
    )
    rings = F.transform(
        tokens,
        lambda r: F.transform(
            r,
            lambda p: F.struct(
                p[0].try_cast("double").alias("x"), p[1].try_cast("double").alias("y")
            ),
        ),
    )
    closed = F.forall(
        rings, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1))
    )
    short = F.exists(tokens, lambda r: F.size(r) < 4)
    parsed = zones.select(
        "zone_id",
        "note",
        F.when(t.isNull(), "null")
        .when(~has_srid | (srid_txt != str(WGS84)), "bad_srid")
        .when(gtype != "POLYGON", "not_polygon")
        .when(~structured, "unparsable")
        .when(short, "open_ring")
        .when(~numeric, "unparsable")
        .when(~closed, "open_ring")
        .alias("reason"),
        rings.alias("_rings"),
    )
    shell_x = F.transform(F.col("_rings")[0], lambda p: p["x"])
    shell_y = F.transform(F.col("_rings")[0], lambda p: p["y"])
    shape = F.struct(
        F.col("_rings").alias("rings"),
        F.array_min(shell_x).alias("xmin"),
        F.array_min(shell_y).alias("ymin"),
        F.array_max(shell_x).alias("xmax"),
        F.array_max(shell_y).alias("ymax"),
        F.lit(WGS84).alias("srid"),
    ).cast(POLYGON)
    return parsed.select(
        "zone_id",
        F.when(F.col("reason").isNull(), shape).alias("shape"),
        "note",
        "reason",
    )


def zones_load(zones: DataFrame) -> DataFrame:
    """Accepted zones: ``zone_id, shape, note`` with the note unchanged."""
    return parse_zones(zones).where(F.col("reason").isNull()).select("zone_id", "shape", "note")


def zone_rejects(zones: DataFrame) -> DataFrame:
    """Refused zone rows: ``zone_id, reason``."""
    return parse_zones(zones).where(F.col("reason").isNotNull()).select("zone_id", "reason")


def read_zones(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("zone_id").cast("long"), F.col("ewkt").cast("string"), F.col("note").cast("string")
    )
