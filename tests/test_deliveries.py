"""Whole deliveries on small networks made up for these tests."""

from __future__ import annotations

import tempfile

import pytest

from hydrant.operators import cad, checks
from hydrant.plans import delivery, loads

POINT, LINE = "struct<x:double,y:double>", "array<struct<x:double,y:double>>"
STAGED = "batch_id string, id string, {} string, state smallint, state_type smallint, expl_id int, the_geom {}"


@pytest.fixture(scope="module")
def network(spark):
    return {
        "net_node": spark.createDataFrame([("1", "V", 1, 3, (0.0, 0.0)), ("2", "V", 1, 4, (10.0, 0.0))], f"node_id string, nodecat_id string, state smallint, expl_id int, the_geom {POINT}"),
        "net_arc": spark.createDataFrame([("3", "P", 1, 3, "1", "2", [(0.0, 0.0), (10.0, 0.0)])], f"arc_id string, arccat_id string, state smallint, expl_id int, node_1 string, node_2 string, the_geom {LINE}"),
        "net_connec": spark.createDataFrame([("4", "C", 1, 3, "3", (5.0, 5.0)), ("5", "C", 1, 3, None, (6.0, 5.0))], f"connec_id string, connecat_id string, state smallint, expl_id int, arc_id string, the_geom {POINT}"),
    }


@pytest.fixture(scope="module")
def lookups(spark):
    catalog = spark.createDataFrame([("V", "NODE"), ("P", "ARC"), ("C", "CONNEC")], "id string, feature_type string")
    return catalog, spark.createDataFrame([], "feature_type string, column_name string, value string")


@pytest.fixture(scope="module")
def staged(spark):
    """Delivery a lays a pipe and connects customers to it in a chain; b has the same customers and links, but no pipe."""
    nodes = [("a", "n1", "V", 1, 1, 3, (0.0, 50.0)), ("a", "n2", "V", 1, 1, 3, (10.0, 50.0)), ("a", "n2", "V", 1, 1, 3, (10.0, 50.0))]
    arcs = [("a", "p1", "P", 1, 1, 3, [(0.0, 50.0), (10.0, 50.1)])]
    places = {"c1": (5.0, 52.0), "c2": (6.0, 54.0), "c3": (7.0, 56.0), "c4": (8.0, 58.0)}
    connecs = [(b, i, "C", 1, 1, 3, p, "x") for b in "ab" for i, p in places.items()]
    # c1 to the pipe, c2 to c1, c3 to c2, c4 to a connec of the network that an arc serves
    ends = {"l1": ("c1", (5.0, 50.05)), "l2": ("c2", places["c1"]), "l3": ("c3", places["c2"]), "l4": ("c4", (5.0, 5.0))}
    links = [(b, i, 1, 3, [places[c], end]) for b in "ab" for i, (c, end) in ends.items()]
    return {
        "NODE": spark.createDataFrame(nodes, STAGED.format("nodecat_id", POINT)),
        "ARC": spark.createDataFrame(arcs, STAGED.format("arccat_id", LINE)),
        "CONNEC": spark.createDataFrame(connecs, STAGED.format("connecat_id", POINT) + ", arc_id string"),
        "LINK": spark.createDataFrame(links, f"batch_id string, id string, state smallint, expl_id int, the_geom {LINE}"),
    }


def test_links_are_matched_once_for_checks_and_load(staged, network, lookups, monkeypatch):
    calls, match = [], checks.link_exits
    monkeypatch.setattr(checks, "link_exits", lambda *given: calls.append(1) or match(*given))
    delivery.load_deliveries(staged, network, *lookups)
    assert len(calls) == 1


def test_customers_are_served_through_their_own_delivery(staged, network, lookups):
    loaded, report = delivery.load_deliveries(staged, network, *lookups)
    counts = {(r.feature_type, r.batch_id): (r.n_warning, r.passed, r.n_loaded) for r in report.collect()}
    assert counts == {
        ("NODE", "a"): (0, True, 2), ("ARC", "a"): (0, True, 1), ("CONNEC", "a"): (0, True, 4), ("CONNEC", "b"): (0, True, 4),
        ("LINK", "a"): (0, True, 4), ("LINK", "b"): (1, False, 0),
    }
    assert [tuple(r) for r in loaded["ARC"].select("node_1", "node_2").collect()] == [("a:n1", "a:n2")]
    served = {r.connec_id: (r.arc_id, r.hops) for r in delivery.served_connecs(loaded, network["net_connec"]).collect()}
    assert served == {"a:c1": ("a:p1", 1), "a:c2": ("a:p1", 2), "a:c3": ("a:p1", 3), "a:c4": ("3", 2)} | {f"b:c{k}": (None, None) for k in range(1, 5)}


def test_joint_deliveries_meet_each_others_features(staged, network, lookups):
    _loaded, report = delivery.load_deliveries(staged, network, *lookups, apart=False)
    assert {r.batch_id: r.passed for r in report.where("feature_type = 'LINK'").collect()} == {"a": True, "b": True}


def test_redelivery_replaces_what_the_delivery_owned(spark, staged, network, lookups):
    out = tempfile.mkdtemp(prefix="hydrant-redelivery-")
    own = {ft: rows for ft, rows in staged.items() if ft != "LINK"}
    delivery.deliver(spark, own, network, *lookups, out, 1)
    # Nodes come again without n2, connecs with an unknown catalog id, and arcs not at all.
    changed = {
        "NODE": own["NODE"].where("id = 'n1'"),
        "ARC": own["ARC"].limit(0),
        "CONNEC": own["CONNEC"].replace({"C": "?"}, subset=["connecat_id"]).where("batch_id = 'a'"),
    }
    for _ in range(2):  # a rerun changes nothing
        delivery.deliver(spark, changed, network, *lookups, out, 2)
    found = delivery.owned_and_network(spark, network, out).where("batch_id is not null").collect()
    assert sorted((r.feature_id, r.delivery) for r in found) == sorted([("a:n1", 2), ("a:p1", 1), *((f"{b}:c{k}", 1) for b in "ab" for k in range(1, 5))])


def test_drawings_in_order(spark, network, lookups):
    columns = f"path string, batch_id string, id string, kind string, layer string, point {POINT}, line {LINE}"
    point = lambda path, i, layer, x: (path, "b", i, "point", layer, (x, 100.0), None)
    rows = [
        point("1", "a", "V", 0.0), point("1", "b", None, 1.0), point("2", "c", "NEW", 0.0), point("2", "d", "NEW", 1.0),
        # each 8 mm from the one before: the second is blocked by the first, so the third loads
        point("1", "e", "V", 5.0), point("2", "f", "V", 5.008), point("3", "g", "V", 5.016), point("3", "h", "NEW", 2.0),
        ("3", "b", "i", "line", "P", None, [(0.05, 100.0), (8.0, 100.0)]), ("4", "b", "j", "line", "L", None, [(8.05, 100.0), (9.0, 100.0)]),
    ]
    types = spark.createDataFrame([(2, "on", 1)], "id smallint, name string, state smallint")
    found = cad.load_in_order(spark.createDataFrame(rows, columns), network["net_node"], types, lookups[0]).collect()
    nodes = {(r.path, r.source_id, r.added_by) for r in found if r.kind == "node"}
    assert nodes == {("1", "a", None), ("1", "e", None), ("2", "d", "2"), ("3", "g", None), ("3", "h", "2")}
    assert {(r.path, r.x) for r in found if r.kind == "junction"} == {("3", 8.0), ("4", 9.0)}
    assert {(r.source_id, r.added_by) for r in found if r.kind == "arc"} == {("i", None), ("j", "4")}
