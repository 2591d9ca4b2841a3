"""Column expressions over the geometry model.

A point is ``struct<x: double, y: double>``, a line ``array<point>`` and a
polygon ``array<line>``.  Everything here is a built-in Spark expression, so it
stays inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"
LINE_TYPE = "array<struct<x:double,y:double>>"
POLYGON_TYPE = "array<array<struct<x:double,y:double>>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xy(point) -> Column:
    """A point reduced to its x and y (any z field dropped)."""
    p = _col(point)
    return F.when(p.isNotNull(), F.struct(p["x"].cast("double").alias("x"), p["y"].cast("double").alias("y")))


def line_xy(line) -> Column:
    """Every vertex of a line reduced to x and y, order and nulls kept."""
    return F.transform(_col(line), lambda v: xy(v))


def polygon_xy(polygon) -> Column:
    """Every vertex of every ring reduced to x and y."""
    return F.transform(_col(polygon), lambda ring: F.transform(ring, lambda v: xy(v)))


def first_vertex(line) -> Column:
    """The first vertex, or null for a null or empty line."""
    return F.try_element_at(_col(line), F.lit(1))


def last_vertex(line) -> Column:
    """The last vertex, or null for a null or empty line; a one-vertex line gives that vertex."""
    return F.try_element_at(_col(line), F.lit(-1))


def n_vertices(line) -> Column:
    return F.coalesce(F.size(_col(line)), F.lit(0))


def point_as_line(point) -> Column:
    """A point as a one-vertex list (null stays null)."""
    p = _col(point)
    return F.when(p.isNotNull(), F.array(p))


def distance(ax, ay, bx, by) -> Column:
    """Planar Euclidean distance between two points given by their coordinates."""
    dx = _col(ax) - _col(bx)
    dy = _col(ay) - _col(by)
    return F.sqrt(dx * dx + dy * dy)


def segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Shortest planar distance from point p to the segment a-b.

    The closest point is ``a + t (b - a)`` with ``t`` the projection clamped to
    ``[0, 1]``; a zero-length segment is its vertex.
    """
    px, py, ax, ay, bx, by = (_col(c) for c in (px, py, ax, ay, bx, by))
    dx = bx - ax
    dy = by - ay
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide((px - ax) * dx + (py - ay) * dy, length2)))).otherwise(
        F.lit(0.0)
    )
    return distance(px, py, ax + t * dx, ay + t * dy)


def geojson_geometry(vertices, is_point) -> Column:
    """GeoJSON geometry text for a vertex list: a Point for one-vertex point features, else a LineString."""
    v = _col(vertices)
    coords = F.transform(v, lambda p: F.array(p["x"], p["y"]))
    point_json = F.to_json(F.struct(F.lit("Point").alias("type"), F.element_at(coords, 1).alias("coordinates")))
    line_json = F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")))
    return F.when(v.isNull(), F.lit("null")).when(_col(is_point), point_json).otherwise(line_json)
