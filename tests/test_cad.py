"""Drawing checks and loads on a small drawing built here."""

from __future__ import annotations

from hydrant.operators import cad

ENTITY = (
    "batch_id string, id string, path string, handle string, kind string, layer string, attrs map<string,string>, srid int, "
    "point struct<x:double,y:double,z:double>, line array<struct<x:double,y:double,z:double>>, "
    "polygon array<array<struct<x:double,y:double,z:double>>>"
)
NODES = "node_id string, nodecat_id string, state smallint, state_type smallint, expl_id int, the_geom struct<x:double,y:double>"
CATALOG = "id string, feature_type string, type_id string, active boolean, descript string"
STATES = "id smallint, name string, state smallint"

# Letter positions on a 10 m grid, all at least 1 m apart.
POS = {c: (1000.0 + 10 * (i % 5), 2000.0 + 10 * (i // 5)) for i, c in enumerate("ABCDEFGHIJKLMNOPQ")}
LINES = ["AB", "BC", "CK", "KL", "CP", "PQ", "QM", "MN", "QJ", "IJ", "OG", "GH", "HD", "DE", "EF"]
POINTS = ["B", "K", "L", "M", "P"]


def drawing(spark, extra=()):
    rows = []
    for i, (a, b) in enumerate(LINES):
        line = [(*POS[a], 0.0), (*POS[b], 0.0)]
        rows.append(("d1", f"L{i:02d}", "f.dxf", f"{i:X}", "line", f"PIPE{i % 3}", {}, 25831, None, line, None))
    for j, p in enumerate(POINTS):
        rows.append(("d1", f"P{j}", "f.dxf", f"A{j}", "point", f"NODE{j % 2}", {}, 25831, (*POS[p], 0.0), None, None))
    rows.extend(extra)
    return spark.createDataFrame(rows, ENTITY)


def empty_nodes(spark):
    return spark.createDataFrame([], NODES)


def test_small_drawing_against_empty_network(spark):
    ents = drawing(spark)
    nodes = empty_nodes(spark)
    assert cad.overlapping_points(ents, nodes).count() == 0
    dangling = cad.dangling_lines(ents)
    assert dangling.count() == 14
    assert dangling.filter("id = 'L03'").count() == 0
    assert cad.new_end_nodes(ents, nodes).count() == 12
    assert cad.existing_end_nodes(ents, nodes).count() == 0
    catalog = spark.createDataFrame([], CATALOG)
    unknown = cad.unknown_layers(ents, catalog)
    assert sorted((r.kind, r.layer) for r in unknown.collect()) == [
        ("line", "PIPE0"), ("line", "PIPE1"), ("line", "PIPE2"), ("point", "NODE0"), ("point", "NODE1")
    ]
    states = spark.createDataFrame([(2, "in_service", 1)], STATES)
    loaded = cad.loaded_features(ents, nodes, states)
    kinds = {k: n for k, n in loaded.groupBy("kind").count().collect()}
    assert kinds["node"] + kinds["junction"] == 17 and kinds["arc"] == 15


def test_loose_ends_at_one_coordinate_and_one_millimetre_apart(spark):
    # three dangling lines ending at one coordinate, and two ends 1 mm apart
    extra = [
        ("d2", "X1", "g.dxf", "1", "line", "P", {}, 1, None, [(0.0, 0.0, 0.0), (50.0, 50.0, 0.0)], None),
        ("d2", "X2", "g.dxf", "2", "line", "P", {}, 1, None, [(0.0, 0.0, 0.0), (-50.0, 50.0, 0.0)], None),
        ("d2", "X3", "g.dxf", "3", "line", "P", {}, 1, None, [(0.0, 0.0, 0.0), (50.0, -50.0, 0.0)], None),
        ("d2", "Y1", "g.dxf", "4", "line", "P", {}, 1, None, [(100.0, 0.0, 0.0), (200.0, 0.0, 0.0)], None),
        ("d2", "Y2", "g.dxf", "5", "line", "P", {}, 1, None, [(100.001, 0.0, 0.0), (300.0, 0.0, 0.0)], None),
    ]
    ents = spark.createDataFrame(extra, ENTITY)
    new = {(r.x, r.y): r.n_ends for r in cad.new_end_nodes(ents, empty_nodes(spark)).collect()}
    assert new[(0.0, 0.0)] == 3
    assert (100.0, 0.0) in new and (100.001, 0.0) in new


def test_retired_node_counts_for_drawings_and_two_nodes_give_one_row(spark):
    ents = drawing(spark)
    b = POS["B"]
    nodes = spark.createDataFrame(
        [("n1", "X", 0, 1, 1, (b[0] + 0.005, b[1])), ("n2", "X", 1, 1, 1, (b[0] - 0.004, b[1]))], NODES
    )
    rows = cad.overlapping_points(ents, nodes).collect()
    assert len(rows) == 1 and rows[0].n_nodes == 2 and rows[0].nearest_node_id == "n2"


def test_dedupe_keeps_copy_out_and_reverse_in(spark):
    line = [(0.0, 0.0, 0.0), (1.0, 1.0, 5.0)]
    copy = [(-0.0, 0.0, 0.0), (1.0, 1.0, None)]
    rev = list(reversed(line))
    rows = [
        ("d", "a", "p", "1", "line", "L1", {}, 1, None, line, None),
        ("d", "b", "p", "2", "line", "L2", {}, 1, None, copy, None),
        ("d", "c", "p", "3", "line", "L1", {}, 1, None, rev, None),
    ]
    out = cad.dedupe_lines(spark.createDataFrame(rows, ENTITY)).collect()
    assert sorted((r.id, r.n_copies) for r in out) == [("a", 2), ("c", 1)]


def test_null_layer_is_skipped_and_catalog_extension_is_idempotent(spark):
    extra = [("d1", "Z", "f.dxf", "FF", "point", None, {}, 1, (5.0, 5.0, 0.0), None, None)]
    ents = drawing(spark, extra)
    catalog = spark.createDataFrame([("PIPE0", "ARC", "PIPE", True, None)], CATALOG)
    assert cad.unknown_layers(ents, catalog).filter("layer is null").count() == 0
    once = cad.extend_catalogs(ents, catalog)
    twice = cad.extend_catalogs(ents, once)
    assert once.count() == twice.count() == 1 + 2 + 2
    ensured = cad.ensure_junction_catalog(cad.ensure_junction_catalog(catalog))
    assert ensured.filter(f"id = '{cad.JUNCTION_CATALOG_ID}' and active").count() == 1
