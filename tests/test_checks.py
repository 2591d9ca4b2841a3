"""Staged feature rules, verdicts, gates, loads and per-batch writes on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from hydrant.operators import checks, load, verdicts
from hydrant.operators.features import CONNEC, NODE, features
from hydrant.plans import feature_checks

STAGE_NODE = (
    "batch_id string, id string, nodecat_id string, the_geom struct<x:double,y:double>, state smallint, state_type smallint, "
    "expl_id int, muni_id int, tstamp timestamp_ntz"
)
NET_NODE = "node_id string, nodecat_id string, state smallint, state_type smallint, expl_id int, the_geom struct<x:double,y:double>"
CATALOG = "id string, feature_type string, type_id string, active boolean, descript string"
DOMAIN = "feature_type string, column_name string, value string"
T0 = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)


def catalog(spark):
    return spark.createDataFrame([("NC1", "NODE", "JUNCTION", True, None), ("CC1", "CONNEC", "CONNEC", None, None)], CATALOG)


def domains(spark):
    rows = [("NODE", "expl_id", str(v)) for v in range(1, 4)] + [("NODE", "muni_id", "7"), ("NODE", "soilcat_id", None)]
    return spark.createDataFrame(rows, DOMAIN)


def test_duplicates_catalog_and_domain_levels(spark):
    rows = [
        ("b1", "n1", "NC1", (0.0, 0.0), 1, 2, 1, 7, T0),
        ("b1", "n1", "NC1", (0.0, 0.0), 1, 2, 1, 7, T0),  # exact repeat: counts once
        ("b1", "n2", None, (10.0, 0.0), 1, 2, None, 7, T0),  # null catalog fails, null expl_id passes
        ("b1", "n3", "NC1", (20.0, 0.0), 1, 2, 1, 8, T0),  # optional mismatch alone
        ("b1", "n4", "NC1", (30.0, 0.0), 1, 2, 1, 8, T0),  # optional mismatch plus a warning
        ("b1", "n4x", "NC1", (30.05, 0.0), 1, 2, 1, 7, T0),
        ("b1", "dup", "NC1", (40.0, 0.0), 1, 2, 1, 7, T0),
        ("b1", "dup", "NC1", (41.0, 0.0), 1, 2, 1, 7, T0),  # same id, other content
        ("b1", None, "NC1", (50.0, 0.0), 1, 2, 1, 7, T0),
        ("b2", "n1", "XX", (60.0, 0.0), 1, 2, 9, 7, T0),
    ]
    staged = spark.createDataFrame(rows, STAGE_NODE)
    net = spark.createDataFrame([], NET_NODE)
    found = checks.findings_for_type(NODE, staged, {"net_node": net}, catalog(spark), domains(spark))
    keys = verdicts.staged_keys({"NODE": staged})
    v = {(r.batch_id, r.id): (r.log_level, tuple(r.rules)) for r in verdicts.row_verdicts(keys, found).collect()}
    assert v[("b1", "n1")] == (None, ())
    assert v[("b1", "n2")] == (3, ("catalog_unknown",))
    assert v[("b1", "n3")] == (3, ("domain:muni_id",))
    assert v[("b1", "n4")] == (2, ("domain:muni_id", "node_near_staged"))
    assert v[("b1", "dup")] == (3, ("duplicate_key",))
    assert v[("b1", None)] == (3, ("duplicate_key",))
    assert v[("b2", "n1")] == (3, ("catalog_unknown", "domain:expl_id"))
    gate = {r.batch_id: (r.n_critical, r.n_warning, r.passed) for r in verdicts.quality_gate(verdicts.row_verdicts(keys, found)).collect()}
    assert gate["b1"] == (4, 2, False)


def test_verdicts_group_keys_with_findings_without_join_or_sort(spark):
    key = "feature_type string, batch_id string, id string"
    keys = spark.createDataFrame([("NODE", "b", "1"), ("NODE", "b", "1"), ("NODE", "b", None), ("NODE", "b", "2")], key)
    rows = [("NODE", "b", "1", "domain:epa_type", None), ("NODE", "b", "1", "catalog_unknown", 3), ("NODE", "b", None, "duplicate_key", 3), ("NODE", "b", "gone", "duplicate_key", 3)]
    out = verdicts.row_verdicts(keys, spark.createDataFrame(rows, f"{key}, rule string, level int"))
    got = {r.id: (r.log_level, r.rules, r.n_findings) for r in out.collect()}
    assert got == {"1": (3, ["catalog_unknown", "domain:epa_type"], 2), None: (3, ["duplicate_key"], 1), "2": (None, [], 0)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Sort|ObjectHash", plan)


def test_proximity_flags_both_members_and_same_coordinate(spark):
    rows = [("b", "a", "NC1", (0.0, 0.0), 1, 2, 1, 7, T0), ("b", "c", "NC1", (0.0, 0.0), 1, 2, 1, 7, T0), ("b", "d", "NC1", (0.1, 0.0), 1, 2, 1, 7, T0)]
    staged = spark.createDataFrame(rows, STAGE_NODE)
    net = spark.createDataFrame([("x", "NC1", 0, 1, 1, (0.0, 0.05)), ("y", "NC1", 1, 1, 1, (0.1, 0.05))], NET_NODE)
    out = {(r.id, r.rule): r.n_matches for r in checks.node_proximity(staged, net).collect()}
    assert out[("a", "node_near_staged")] == 2 and out[("c", "node_near_staged")] == 2 and out[("d", "node_near_staged")] == 2
    # the retired node x does not count; the live node y is 0.112 from a and 0.05 from d
    assert ("a", "node_near_network") not in out and out[("d", "node_near_network")] == 1


def test_link_end_prefers_an_arc_over_a_closer_connec(spark):
    links = spark.createDataFrame(
        [("b", "l1", 1, 1, [(0.0, 0.0), (10.0, 0.09)]), ("b", "l2", 1, 1, []), ("b", "l3", 1, 1, None)],
        "batch_id string, id string, state smallint, expl_id int, the_geom array<struct<x:double,y:double>>",
    )
    arcs = spark.createDataFrame([("a1", 1, [(0.0, 0.0), (20.0, 0.0)])], "arc_id string, state smallint, the_geom array<struct<x:double,y:double>>")
    connecs = spark.createDataFrame([("c1", 1, (10.0, 0.1))], "connec_id string, state smallint, the_geom struct<x:double,y:double>")
    out = {r.id: (r.exit_type, r.exit_id, r.level) for r in checks.link_end_check(links, arcs, connecs).collect()}
    assert out["l1"] == ("ARC", "a1", None)
    assert out["l2"] == (None, None, 2) and out["l3"] == (None, None, 2)


def test_loaded_connecs_clear_arc_and_truncate_time(spark):
    staged = spark.createDataFrame(
        [("b", "c1", "CC1", (0.0, 0.0), 1, 2, 1, "A9", T0)],
        "batch_id string, id string, connecat_id string, the_geom struct<x:double,y:double>, state smallint, state_type smallint, "
        "expl_id int, arc_id string, tstamp timestamp_ntz",
    )
    gate = spark.createDataFrame([("CONNEC", "b", 1, 0, 0, True, True)], "feature_type string, batch_id string, n_features long, n_critical long, n_warning long, passed boolean, passed_topocontrol boolean")
    row = load.load_connecs(staged, gate).first()
    assert row.connec_id == "b:c1" and row.arc_id is None and row.tstamp == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert CONNEC.network_id == "connec_id"


def test_service_arc_chains_resolve_and_cycles_stay_null(spark):
    parents = [("c1", "ARC", "A1")] + [(f"c{i}", "CONNEC", f"c{i - 1}") for i in range(2, 7)]
    parents += [("x1", "CONNEC", "x2"), ("x2", "CONNEC", "x1"), ("y1", "CONNEC", "orphan")]
    df = spark.createDataFrame(parents, "connec_id string, exit_type string, exit_id string")
    out = {r.connec_id: (r.arc_id, r.hops) for r in load.propagate_service_arc(df).collect()}
    assert out["c6"] == ("A1", 6) and out["c1"] == ("A1", 1)
    assert out["x1"] == (None, None) and out["x2"] == (None, None) and out["y1"] == (None, None)


def test_rows_that_differ_only_in_unread_columns_stay_apart(spark):
    rows = [("b", "1", None, "x", 0.0), ("b", "1", "x", None, 0.0), ("b", "2", "x", "y", 0.0), ("b", "2", "x", "y", -0.0), ("b", None, None, None, None)]
    staged = spark.createDataFrame(rows, "batch_id string, id string, code string, label string, label_x double")
    assert features(staged, ["batch_id", "id"]).collect() == [("b", "2")]
    assert {(r.id, r.n_rows) for r in checks.duplicate_keys(staged, "NODE").collect()} == {("1", 2), (None, 1)}


def test_checks_do_not_shuffle_columns_that_they_do_not_read(spark, sf0001):
    for query in (feature_checks.connec_proximity, feature_checks.node_proximity, feature_checks.flagged_features):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"keys=\[[^\]]*\bobserv#", plan)
