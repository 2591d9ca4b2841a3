"""Distance joins on a uniform grid, expressed as equi-joins Spark can hash.

A bare ``ST_DWithin``-style predicate plans as a nested-loop join, so every
operator here turns it into an equi-join on grid cells:

* cell size ``c`` is a power of two (so ``x / c`` is exact) and larger than the
  radius ``r``;
* the *query* side is placed in the one cell that holds each point;
* the *target* side is registered in every cell touched by its bounding box
  grown by ``r`` (a point's box is the point itself, a line is cut into pieces
  no longer than ``c`` first);
* rows meet on ``(on keys, cell)`` and the exact distance filter keeps
  ``distance <= r``.

A query point and a target point therefore meet in exactly one cell, so point
pairs are never repeated.  The joins shuffle on the cell key only; adaptive
execution splits a crowded cell if the data is skewed.  Both sides grow with
the network or the deliveries, so they are merged (``join_features``) and
neither is broadcast.  No Python runs in these plans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.functions.geometry import distance, segment_distance

# Registration boxes are grown by this much beyond the radius so that rounding
# in ``x - r`` can never leave out a pair at distance exactly ``r``.
_SLACK = 1e-6


def grid_cell_size(r: float, factor: float = 4.0, minimum: float = 0.0) -> float:
    """The power of two at least ``factor * r`` and ``minimum``, and above ``r``."""
    target = max(r * factor, minimum, 1e-9)
    c = 2.0 ** math.ceil(math.log2(target))
    while c <= r:
        c *= 2.0
    return c


def join_features(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables that both have a row for each feature or coordinate.

    They are merged: to be broadcast, a table is gathered by the driver, and a
    plan has dozens of such joins whose compressed size looks small enough.
    """
    return left.join(right.hint("merge"), list(on), how)


def _cell(v, c: float):
    return F.floor(v / F.lit(c)).cast("long")


def locate(df: DataFrame, x: str, y: str, c: float) -> DataFrame:
    """Add ``_cx, _cy``: the single cell holding each point (rows with null x or y drop out)."""
    return df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select("*", _cell(F.col(x), c).alias("_cx"), _cell(F.col(y), c).alias("_cy"))


def register_box(df: DataFrame, xmin, xmax, ymin, ymax, c: float) -> DataFrame:
    """One row per grid cell touched by the box ``[xmin, xmax] x [ymin, ymax]``."""
    spans = df.select("*", F.sequence(_cell(ymin, c), _cell(ymax, c)).alias("_ys"), F.explode(F.sequence(_cell(xmin, c), _cell(xmax, c))).alias("_cx"))
    return spans.select(*[F.col(f"`{n}`") for n in spans.columns if n != "_ys"], F.explode("_ys").alias("_cy"))


def register_points(df: DataFrame, x: str, y: str, c: float, reach: float) -> DataFrame:
    """One row per cell touched by the square of half-side ``reach`` around each point."""
    grow = reach + _SLACK
    df = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return register_box(df, F.col(x) - grow, F.col(x) + grow, F.col(y) - grow, F.col(y) + grow, c)


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    r: float,
    on: Sequence[str] = (),
    left_xy: tuple[str, str] = ("x", "y"),
    right_xy: tuple[str, str] = ("ox", "oy"),
    dist_col: str = "dist",
) -> DataFrame:
    """Every pair of a left and a right point with equal ``on`` keys and distance ``<= r``.

    Apart from ``on``, left and right column names must be disjoint.  The
    result has all columns of both sides plus ``dist_col``.  Each pair appears
    once.  Put the smaller (or pre-grouped) side on the right: it is the one
    registered in neighbouring cells.
    """
    c = grid_cell_size(r)
    lx, ly = left_xy
    rx, ry = right_xy
    query = locate(left, lx, ly, c)
    target = register_points(right, rx, ry, c, r)
    joined = join_features(query, target, [*on, "_cx", "_cy"]).drop("_cx", "_cy")
    return joined.select("*", distance(lx, ly, rx, ry).alias(dist_col)).filter(F.col(dist_col) <= F.lit(r))


def nearest_within(
    left: DataFrame,
    right: DataFrame,
    r: float,
    left_key: Sequence[str],
    right_id: str,
    on: Sequence[str] = (),
    left_xy: tuple[str, str] = ("x", "y"),
    right_xy: tuple[str, str] = ("ox", "oy"),
) -> DataFrame:
    """For each left key with a right point within ``r``: the nearest one.

    Ties on distance go to the lowest ``right_id``.  Returns ``left_key``,
    ``right_id`` and ``dist``; keys without a match are absent, so callers
    left-join the result back.  The minimum is a partial (map-side) aggregate.
    """
    pairs = pairs_within(left.select(*dict.fromkeys([*on, *left_key, *left_xy])), right, r, on, left_xy, right_xy)
    best = pairs.groupBy(*dict.fromkeys([*on, *left_key])).agg(F.min(F.struct(F.col("dist"), F.col(right_id))).alias("_best"))
    return best.select(*dict.fromkeys([*on, *left_key]), F.col("_best")[right_id].alias(right_id), F.col("_best.dist").alias("dist"))


def keys_with_match(
    left: DataFrame,
    right: DataFrame,
    r: float,
    left_key: Sequence[str],
    how: str,
    on: Sequence[str] = (),
    left_xy: tuple[str, str] = ("x", "y"),
    right_xy: tuple[str, str] = ("ox", "oy"),
) -> DataFrame:
    """Semi (``how="left_semi"``) or anti (``"left_anti"``) distance filter of ``left``.

    Matches are reduced to left keys before joining back, because an anti join
    on the cell rows themselves would keep every empty neighbour cell.  Left
    keys must be non-null.
    """
    keys = list(dict.fromkeys([*on, *left_key]))
    hits = pairs_within(left.select(*dict.fromkeys([*keys, *left_xy])), right, r, on, left_xy, right_xy).select(*keys).distinct()
    return join_features(left, hits, keys, how)


def line_segments(lines: DataFrame, geom: str) -> DataFrame:
    """One row per segment of each line, ``_ax, _ay, _bx, _by``, in place of the line itself.

    A one-vertex line gives one zero-length segment; null and empty lines give none.
    """
    g = F.col(geom)
    n = F.size(g)

    def segment(a, i):
        b = F.get(g, F.least(i + 1, n - 1))
        return F.struct(a["x"].alias("_ax"), a["y"].alias("_ay"), b["x"].alias("_bx"), b["y"].alias("_by"))

    keep = [F.col(f"`{c}`") for c in lines.columns if c != geom]
    segs = lines.filter(g.isNotNull() & (n > 0)).select(*keep, F.inline(F.transform(F.slice(g, 1, F.greatest(n - 1, F.lit(1))), segment)))
    return segs.filter(F.col("_ax").isNotNull() & F.col("_ay").isNotNull() & F.col("_bx").isNotNull() & F.col("_by").isNotNull())


def register_segments(segments: DataFrame, c: float, reach: float) -> DataFrame:
    """Register each segment in the cells touched by its pieces' boxes grown by ``reach``.

    Segments are cut into pieces no longer than ``c`` so that a long diagonal
    pipe does not register in every cell of its bounding box.
    """
    ax, ay, bx, by = (F.col(k) for k in ("_ax", "_ay", "_bx", "_by"))
    length = F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
    pieces = F.greatest(F.lit(1), F.ceil(length / F.lit(c)).cast("int"))
    counted = segments.select("*", pieces.alias("_n"))
    cut = counted.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k"))
    t0 = F.col("_k") / F.col("_n")
    t1 = (F.col("_k") + 1) / F.col("_n")
    p0x, p0y = ax + t0 * (bx - ax), ay + t0 * (by - ay)
    p1x, p1y = ax + t1 * (bx - ax), ay + t1 * (by - ay)
    grow = reach + _SLACK
    boxed = register_box(
        cut,
        F.least(p0x, p1x) - grow,
        F.greatest(p0x, p1x) + grow,
        F.least(p0y, p1y) - grow,
        F.greatest(p0y, p1y) + grow,
        c,
    )
    return boxed.drop("_n", "_k")


def nearest_line_within(
    points: DataFrame,
    lines: DataFrame,
    r: float,
    point_key: Sequence[str],
    line_id: str,
    line_geom: str = "the_geom",
    point_xy: tuple[str, str] = ("x", "y"),
    segment_cell: float = 32.0,
    on: Sequence[str] = (),
) -> DataFrame:
    """For each point key with a line within ``r``: the nearest line, measured to its polyline.

    Ties on distance go to the lowest ``line_id``.  Returns ``point_key``,
    ``line_id`` and ``dist``.  The cell size follows the typical segment
    length (``segment_cell``) rather than the radius, because lines, unlike
    points, have extent.  With ``on`` keys, only lines that share a point's keys count for it.
    """
    c = grid_cell_size(r, minimum=segment_cell)
    px, py = point_xy
    keys = list(dict.fromkeys([*on, *point_key]))
    query = locate(points.select(*dict.fromkeys([*keys, px, py])), px, py, c)
    target = register_segments(line_segments(lines.select(*on, line_id, line_geom), line_geom), c, r)
    joined = join_features(query, target, [*on, "_cx", "_cy"])
    scored = joined.withColumn("dist", segment_distance(px, py, "_ax", "_ay", "_bx", "_by")).filter(F.col("dist") <= F.lit(r))
    best = scored.groupBy(*keys).agg(F.min(F.struct(F.col("dist"), F.col(line_id))).alias("_best"))
    return best.select(*keys, F.col("_best")[line_id].alias(line_id), F.col("_best.dist").alias("dist"))


def coordinate_groups(points: DataFrame, x: str, y: str, id_col: str | None, by: Sequence[str] = (), prefix: str = "o") -> DataFrame:
    """Collapse points that share a coordinate into one row.

    Returns ``by`` keys, ``<prefix>x``, ``<prefix>y``, ``<prefix>n`` (points at
    that coordinate) and, with an ``id_col``, ``<prefix>min_id`` (lowest id
    there).  Coincident points -- apartment blocks of connecs, copies of one
    node -- then cost one row in every distance join instead of a quadratic
    number of pairs.  The grouping is a partial aggregate, so a crowded
    coordinate is combined before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias(f"{prefix}n")]
    if id_col is not None:
        aggs.append(F.min(id_col).alias(f"{prefix}min_id"))
    g = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by, F.col(x).alias(f"{prefix}x"), F.col(y).alias(f"{prefix}y"))
    return g.agg(*aggs)
