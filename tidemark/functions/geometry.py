"""Planar geometry as Spark column expressions.

Points are ``struct<x, y, srid>``; polygons are rings of ``struct<x, y>`` with ring 0
the shell and later rings holes. Coordinates are degrees, edges are straight lines in
degrees and nothing wraps at the antimeridian.

Point in polygon: a point is inside when it lies on any edge (shell or hole) or when a
ray from it towards +x crosses the rings an odd number of times. For the edge a -> b
and the point p, ``cross = (b.x - a.x) * (p.y - a.y) - (b.y - a.y) * (p.x - a.x)``;
p is on the edge when ``cross = 0`` and p lies in the edge's box, and the edge counts
as a crossing when ``(a.y > p.y) != (b.y > p.y)`` and ``(cross > 0) = (b.y > a.y)``.
There is no division, so no error under ANSI mode. NaN coordinates are outside and a
NULL coordinate gives NULL (unknown).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import WGS84


def point(lon: Column, lat: Column, srid: int = WGS84) -> Column:
    return F.struct(lon.alias("x"), lat.alias("y"), F.lit(srid).cast("int").alias("srid"))


def point_from_lonlat(lon: Column, lat: Column, supplied: Column) -> Column:
    """The point of the coordinates when both are present, else the supplied point."""
    return F.when(lon.isNotNull() & lat.isNotNull(), point(lon, lat)).otherwise(supplied)


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def in_box(px: Column, py: Column, xmin, ymin, xmax, ymax) -> Column:
    """Closed rectangle test, edges included; NaN is outside, NULL stays NULL."""
    return (
        ~F.isnan(px)
        & ~F.isnan(py)
        & (px >= _c(xmin))
        & (px <= _c(xmax))
        & (py >= _c(ymin))
        & (py <= _c(ymax))
    )


def edges_expr(rings_col: str) -> Column:
    """All edges of all rings of a polygon column: ``array<struct<ax, ay, bx, by>>``."""
    return F.expr(
        f"flatten(transform({rings_col}, r -> transform(sequence(1, size(r) - 1), "
        "i -> named_struct('ax', r[i - 1].x, 'ay', r[i - 1].y, 'bx', r[i].x, 'by', r[i].y))))"
    )


def inside_edges(px: str, py: str, edges: str, xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """Point-in-polygon against an array of edges. Of the polygon's edges, those that reach
    the point's latitude are enough."""
    cross = f"((e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax))"
    on_edge = (
        f"exists({edges}, e -> {cross} = 0 "
        f"AND {px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
        f"AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))"
    )
    crossings = (
        f"aggregate({edges}, 0, (acc, e) -> acc + IF(((e.ay > {py}) != (e.by > {py})) "
        f"AND (({cross} > 0) = (e.by > e.ay)), 1, 0))"
    )
    box = in_box(F.col(px), F.col(py), F.col(xmin), F.col(ymin), F.col(xmax), F.col(ymax))
    return box & (F.expr(on_edge) | (F.expr(crossings) % 2 == 1))


def z_order(lon: Column, lat: Column, bits: int = 16) -> Column:
    """A Morton (Z-order) key interleaving the bits of the quantised coordinates.

    Nearby points get nearby keys, so sorting by it stores them together. Coordinates
    are clamped to the world box; NaN sorts last and NULL gives NULL.
    """
    scale = (1 << bits) - 1

    def quantise(v: Column, lo: float, hi: float) -> Column:
        q = F.floor((F.least(F.greatest(v, F.lit(lo)), F.lit(hi)) - lo) / (hi - lo) * scale)
        return F.when(F.isnan(v), F.lit(scale)).otherwise(q).cast("long")

    def spread(v: Column) -> Column:
        # Spread 16 bits over the even bit positions of 32.
        v = v.bitwiseOR(F.shiftleft(v, 8)).bitwiseAND(0x00FF00FF)
        v = v.bitwiseOR(F.shiftleft(v, 4)).bitwiseAND(0x0F0F0F0F)
        v = v.bitwiseOR(F.shiftleft(v, 2)).bitwiseAND(0x33333333)
        v = v.bitwiseOR(F.shiftleft(v, 1)).bitwiseAND(0x55555555)
        return v

    return spread(quantise(lon, -180.0, 180.0)).bitwiseOR(F.shiftleft(spread(quantise(lat, -90.0, 90.0)), 1))
