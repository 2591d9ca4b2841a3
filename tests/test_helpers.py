"""Small table helpers: batch selection, deletes by id, staging an open layer from WKT."""

from __future__ import annotations

from hydrant.operators import load, raw
from hydrant.operators.features import select_batch


def test_select_batch_and_delete_ids(spark):
    df = spark.createDataFrame([("b1", "n1"), ("b2", "n2"), ("b1", "n3")], "batch_id string, node_id string")
    assert sorted(r.node_id for r in select_batch(df, "b1").collect()) == ["n1", "n3"]
    ids = spark.createDataFrame([("n1",), ("n1",), ("zz",)], "node_id string")
    assert sorted(r.node_id for r in load.delete_ids(df, ids, "node_id").collect()) == ["n2", "n3"]


def test_stage_table_parses_lines_and_flags_bad_text(spark):
    layer = spark.createDataFrame([("a", "LINESTRING (0 0, 1 1)"), ("b", "LINESTRING (0 0, x)"), ("c", None)], "id string, wkt string")
    got = {r.id: (r.geom_parsed, r.srid) for r in raw.stage_table(layer, "wkt", is_point=False, srid=25831).collect()}
    assert got == {"a": (True, 25831), "b": (False, 25831), "c": (False, 25831)}
