"""Single deliveries, a project's own radii, own nodes under topology control, and network tables written anew."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from hydrant.operators import load
from hydrant.plans import insights, loads
from hydrant.sources.tables import read_table

NODE = "node_id string, nodecat_id string, state smallint, state_type smallint, expl_id int, the_geom struct<x:double,y:double>"
STAGED = "batch_id string, id string, {} string, state smallint, state_type smallint, expl_id int, the_geom {}"


def _rows(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_arcs_connect_to_nodes_of_their_own_delivery_only(spark):
    nodes = spark.createDataFrame([("a", "n1", "V", 1, 1, 1, (10.0, 0.0)), ("b", "n2", "V", 1, 1, 1, (50.0, 0.0))], STAGED.format("nodecat_id", "struct<x:double,y:double>"))
    line = "array<struct<x:double,y:double>>"
    arcs = spark.createDataFrame(
        [("a", "p1", "P", 1, 1, 1, [(0.0, 0.1), (10.0, 0.2)]), ("b", "p2", "P", 1, 1, 1, [(0.0, 0.0), (10.0, 0.0)])], STAGED.format("arccat_id", line)
    )
    network = spark.createDataFrame([("n0", "V", 1, 1, 1, (0.0, 0.0))], NODE)
    catalog = spark.createDataFrame([("V", "NODE"), ("P", "ARC")], "id string, feature_type string")
    domains = spark.createDataFrame([], "feature_type string, column_name string, value string")
    loaded = insights.load_with_topocontrol(nodes, arcs, network, catalog, domains)
    want = {("NODE", "a:n1", None, None): 1, ("NODE", "b:n2", None, None): 1, ("ARC", "a:p1", "n0", "a:n1"): 1}
    assert _rows(loaded, "feature_type", "feature_id", "node_1", "node_2") == want


def test_deleted_rows_return_when_they_are_loaded_again(spark, sf0001):
    out = tempfile.mkdtemp(prefix="hydrant-restore-")
    network = read_table(spark, sf0001, "net_node")
    expl_id = network.agg({"expl_id": "min"}).first()[0]
    paths = loads.write_network(spark, sf0001, out, delete_expl_id=expl_id)
    left = spark.read.parquet(paths["net_node"])
    assert left.filter(left["expl_id"] == expl_id).count() == 0 < left.count() < network.count()
    restored = load.merge_features(left, network.filter(network["expl_id"] == expl_id), "node_id")
    assert _rows(restored) == _rows(network)
    assert os.path.isdir(paths["net_arc"])
