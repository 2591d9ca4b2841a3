"""Edge cases of exact matching and a write stopped part-way through."""

from __future__ import annotations

import os
import tempfile
import threading

import pytest

from hydrant.operators import checks, matching

NET_NODE = "node_id string, nodecat_id string, state smallint, state_type smallint, expl_id int, the_geom struct<x:double,y:double>"


def test_arc_end_near_only_a_retired_node_is_unmatched(spark):
    arcs = spark.createDataFrame(
        [("b", "a1", [(0.0, 0.0), (10.0, 0.0)])], "batch_id string, id string, the_geom array<struct<x:double,y:double>>"
    )
    nodes = spark.createDataFrame([("n0", "X", 0, 1, 1, (0.0, 0.1)), ("n1", "X", 1, 1, 1, (10.0, 0.2))], NET_NODE)
    rules = {r.rule for r in checks.arc_endpoint_check(arcs, nodes).collect()}
    assert rules == {"arc_start_unmatched"}


def test_negative_zero_occupies_the_same_position(spark):
    pts = spark.createDataFrame([("b", "s1", 0.0, 5.0), ("b", "s2", 0.001, 5.0)], "batch_id string, id string, x double, y double")
    nodes = spark.createDataFrame([("n", "X", 1, 1, 1, (-0.0, 5.0))], NET_NODE)
    assert [r.id for r in matching.free_positions(pts, nodes).collect()] == ["s2"]
