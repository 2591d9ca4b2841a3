"""Grid distance joins equal brute force and plan as hash joins."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hydrant.operators import checks, load, spatial

PTS = "id string, x double, y double"
OPTS = "oid string, ox double, oy double"


def brute_pairs(left, right, r):
    out = set()
    for a, ax, ay in left:
        for b, bx, by in right:
            if math.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by)) <= r:
                out.add((a, b))
    return out


coords = st.floats(min_value=-50, max_value=50, allow_nan=False).map(lambda v: round(v, 3))


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.tuples(coords, coords), min_size=1, max_size=25),
    right=st.lists(st.tuples(coords, coords), min_size=1, max_size=25),
    r=st.sampled_from([0.01, 0.1, 0.5, 3.0, 15.0]),
)
def test_pairs_within_equals_brute_force(spark, left, right, r):
    lrows = [(f"l{i}", x, y) for i, (x, y) in enumerate(left)]
    rrows = [(f"r{i}", x, y) for i, (x, y) in enumerate(right)]
    got = spatial.pairs_within(spark.createDataFrame(lrows, PTS), spark.createDataFrame(rrows, OPTS), r)
    assert {(row.id, row.oid) for row in got.collect()} == brute_pairs(lrows, rrows, r)
    assert got.count() == len(brute_pairs(lrows, rrows, r))


def test_pair_at_exact_radius_across_cell_edge_and_negative(spark):
    # 0.5 apart exactly, straddling the cell boundary at 0, with negative coordinates.
    left = spark.createDataFrame([("a", -0.25, -3.0), ("b", -100.5, 7.0)], PTS)
    right = spark.createDataFrame([("c", 0.25, -3.0), ("d", -100.0, 7.0)], OPTS)
    got = spatial.pairs_within(left, right, 0.5).select("id", "oid").collect()
    assert sorted(tuple(r) for r in got) == [("a", "c"), ("b", "d")]


def test_nearest_ties_go_to_lowest_id(spark):
    left = spark.createDataFrame([("p", 0.0, 0.0)], PTS)
    right = spark.createDataFrame([("n2", 0.3, 0.0), ("n1", -0.3, 0.0), ("n0", 0.0, 0.6)], OPTS)
    got = spatial.nearest_within(left, right, 0.5, ["id"], "oid").collect()
    assert [(r.id, r.oid, r.dist) for r in got] == [("p", "n1", 0.3)]


def test_nearest_line_long_diagonal_and_zero_length_segment(spark):
    lines = spark.createDataFrame(
        [("diag", [(0.0, 0.0), (1000.0, 1000.0)]), ("dot", [(5.0, 5.0), (5.0, 5.0)]), ("one", [(9.0, 0.0)]), ("empty", []), ("none", None)],
        "arc_id string, the_geom array<struct<x:double,y:double>>",
    )
    pts = spark.createDataFrame([("mid", 500.05, 499.95), ("at_dot", 5.0, 5.05), ("at_one", 9.0, 0.01), ("far", -50.0, 50.0)], PTS)
    got = {r.id: (r.arc_id, round(r.dist, 9)) for r in spatial.nearest_line_within(pts, lines, 0.1, ["id"], "arc_id").collect()}
    assert got["mid"] == ("diag", round(math.sqrt(2) * 0.05, 9))
    assert got["at_dot"][0] in ("diag", "dot")
    assert got["at_one"] == ("one", 0.01)
    assert "far" not in got


def test_distance_joins_plan_without_nested_loops_or_python(spark):
    left = spark.createDataFrame([("a", 0.0, 0.0)], PTS)
    right = spark.createDataFrame([("b", 0.0, 0.0)], OPTS)
    lines = spark.createDataFrame([("l", [(0.0, 0.0), (1.0, 1.0)])], "arc_id string, the_geom array<struct<x:double,y:double>>")
    plans = [
        spatial.pairs_within(left, right, 0.1),
        spatial.nearest_within(left, right, 0.1, ["id"], "oid"),
        spatial.keys_with_match(left, right, 0.1, ["id"], "left_anti"),
        spatial.nearest_line_within(left, lines, 0.1, ["id"], "arc_id"),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
        assert "Python" not in text and "ArrowEval" not in text


def test_features_are_merged_and_not_gathered_by_the_driver(spark):
    left = spark.createDataFrame([("a", 0.0, 0.0)], PTS)
    right = spark.createDataFrame([("b", 0.0, 0.0)], OPTS)
    lines = spark.createDataFrame([("b", "l", 1, [(0.0, 0.0), (1.0, 1.0)])], "batch_id string, arc_id string, state int, the_geom array<struct<x:double,y:double>>")
    points = spark.createDataFrame([("n", 1, (0.0, 0.0))], "node_id string, state int, the_geom struct<x:double,y:double>")
    own = points.withColumn("batch_id", F.lit("b"))
    plans = [
        spatial.pairs_within(left, right, 0.1),
        spatial.keys_with_match(left, right, 0.1, ["id"], "left_anti"),
        spatial.nearest_line_within(left, lines, 0.1, ["id"], "arc_id"),
        checks.arc_endpoint_check(lines, points, feats=lines.withColumnRenamed("arc_id", "id"), delivered=own),
        load.end_nodes(lines, points, "arc_id", delivered=own),
    ]
    for df in plans:
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_null_geometry_matches_nothing(spark):
    left = spark.createDataFrame([("a", None, None), ("b", 1.0, None)], PTS)
    right = spark.createDataFrame([("c", 1.0, 1.0)], OPTS)
    assert spatial.pairs_within(left, right, 10.0).count() == 0


def test_coordinate_groups_fold_negative_zero(spark):
    pts = spark.createDataFrame([("a", 0.0, 1.0), ("b", -0.0, 1.0)], PTS)
    g = spatial.coordinate_groups(pts, "x", "y", "id").collect()
    assert len(g) == 1 and g[0].on == 2 and g[0].omin_id == "a"
    assert spatial.grid_cell_size(0.5) > 0.5 and math.log2(spatial.grid_cell_size(0.1)).is_integer()
