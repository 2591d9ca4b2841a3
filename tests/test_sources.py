"""File readers, GeoJSON output and the incremental gate stream."""

from __future__ import annotations

import json
import os
import sqlite3
import struct
import tempfile

from pyspark.sql import functions as F
from hydrant.plans import feature_checks, files
from hydrant.sources import dxf, gpkg

# A small drawing made up for this test: one point, one polyline, one line,
# one old-style polyline with vertices, and a text entity the reader does not support.
DRAWING_PAIRS = [
    ("0", "SECTION"), ("2", "ENTITIES"),
    ("0", "POINT"), ("5", "1A"), ("8", "JUNCTION-DN90"), ("10", "401000.5"), ("20", "4500000.25"), ("30", "0.0"),
    ("0", "LWPOLYLINE"), ("5", "1B"), ("8", "PVC63"), ("90", "3"), ("70", "0"),
    ("10", "1.0"), ("20", "2.0"), ("10", "3.0"), ("20", "4.0"), ("10", "5.0"), ("20", "6.0"),
    ("0", "LINE"), ("5", "1C"), ("8", "0"), ("10", "0.0"), ("20", "0.0"), ("11", "1.0"), ("21", "1.0"),
    ("0", "POLYLINE"), ("5", "1D"), ("8", "P"),
    ("0", "VERTEX"), ("10", "7.0"), ("20", "8.0"),
    ("0", "VERTEX"), ("10", "9.0"), ("20", "10.0"),
    ("0", "SEQEND"),
    ("0", "TEXT"), ("5", "1E"), ("8", "LABELS"),
    ("0", "ENDSEC"), ("0", "EOF"),
]
DRAWING = "\n".join(f"{code}\n{value}" for code, value in DRAWING_PAIRS) + "\n"


def test_dxf_entities_and_problems(spark):
    root = tempfile.mkdtemp(prefix="hydrant-dxf-")
    os.makedirs(os.path.join(root, "d1"))
    with open(os.path.join(root, "d1", "a.dxf"), "w") as fh:
        fh.write(DRAWING)
    # deliberately corrupt drawing, made up for the test
    with open(os.path.join(root, "d1", "broken.dxf"), "w") as fh:
        fh.write("0\nSECTION\nnot-a-code\nENTITIES\n")
    deliveries = spark.createDataFrame([("d1/a.dxf", "b1", 25831)], "path string, batch_id string, srid int")
    ents, problems = dxf.read_cad_files(spark, root, deliveries)
    got = {r.handle: r for r in ents.collect()}
    assert set(got) == {"1A", "1B", "1C", "1D"}
    assert (got["1A"].kind, got["1A"].point.x, got["1A"].point.y, got["1A"].batch_id) == ("point", 401000.5, 4500000.25, "b1")
    assert [(v.x, v.y) for v in got["1B"].line] == [(1.0, 2.0), (3.0, 4.0), (5.0, 6.0)]
    assert [(v.x, v.y) for v in got["1D"].line] == [(7.0, 8.0), (9.0, 10.0)]
    issues = {(r.path, r.problem.split(":")[0]) for r in problems.collect()}
    assert ("d1/a.dxf", "unsupported entity TEXT") in issues
    assert ("d1/broken.dxf", "unreadable") in issues


def _gpkg(path, layers):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE gpkg_contents (table_name TEXT PRIMARY KEY, data_type TEXT, identifier TEXT)")
    for name, fields, rows in layers:
        cols = ", ".join(f'"{f}" TEXT' for f in fields)
        con.execute(f'CREATE TABLE "{name}" (fid INTEGER PRIMARY KEY, {cols})')
        con.execute("INSERT INTO gpkg_contents VALUES (?, 'features', ?)", (name, name))
        for row in rows:
            marks = ", ".join("?" for _ in row)
            con.execute(f'INSERT INTO "{name}" VALUES ({marks})', row)
    con.commit()
    con.close()


def test_gpkg_layers_and_fields(spark):
    root = tempfile.mkdtemp(prefix="hydrant-gpkg-")
    # made-up features; the street name keeps its apostrophe and trailing space
    _gpkg(
        os.path.join(root, "a.gpkg"),
        [("node", ["id", "state"], [(1, "N1", " 1"), (2, "N2", None)]), ("connec", ["id", "streetname"], [(5, "C1", "O'Brien ")])],
    )
    # deliberately corrupt file, made up for the test
    with open(os.path.join(root, "bad.gpkg"), "wb") as fh:
        fh.write(b"not a database")
    layers = {(r.path, r.layer): (r.n_features, r.is_default) for r in gpkg.list_layers(spark, root).filter("problem is null").collect()}
    assert layers == {("a.gpkg", "node"): (2, True), ("a.gpkg", "connec"): (1, False)}
    fields = gpkg.read_fields(spark, root)
    values = {(r.layer, r.fid, r.field): r.value for r in fields.filter("problem is null").collect()}
    assert values == {
        ("node", 1, "id"): "N1",
        ("node", 1, "state"): " 1",
        ("node", 2, "id"): "N2",
        ("connec", 5, "id"): "C1",
        ("connec", 5, "streetname"): "O'Brien ",
    }
    assert fields.filter(F.col("path") == "bad.gpkg").filter("problem is not null").count() == 1


def test_flagged_geojson_parses(spark, sf0001):
    lines = feature_checks.export_flagged_geojson(spark, sf0001).collect()
    assert lines
    for row in lines[:50]:
        doc = json.loads(row.geojson)
        assert doc["type"] == "Feature"
        assert set(doc["properties"]) == {"feature_type", "batch_id", "id", "catalog_id", "log_level", "rules"}
        if doc["geometry"] is not None:
            assert doc["geometry"]["type"] == ("Point" if row.feature_type in ("NODE", "CONNEC") else "LineString")


def test_deliveries_are_joined_to_files_and_not_to_features(spark):
    deliveries = spark.createDataFrame([("a.gpkg", "b1")], "path string, batch_id string")
    plan = gpkg.read_features(spark, tempfile.mkdtemp(prefix="hydrant-gpkg-"), deliveries)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("BroadcastHashJoin")


# Made up for these tests: a hatch with two rings, a closed line, a curved line, coordinates that are no numbers,
# a line that is no group code, and a layer name with blanks.
DAMAGED_PAIRS = [
    ("0", "SECTION"), ("2", "BLOCKS"), ("0", "POINT"), ("5", "0"), ("10", "1"), ("20", "1"), ("0", "ENDSEC"),
    ("0", "SECTION"), ("2", "ENTITIES"),
    ("0", "HATCH"), ("5", "A"), ("8", " BUILDING A "), ("10", "0.0"), ("20", "0.0"), ("91", "2"),
    ("92", "2"), ("73", "1"), ("93", "3"), ("10", "0"), ("20", "0"), ("10", "4"), ("20", "0"), ("10", "4"), ("20", "4"), ("97", "0"),
    ("92", "1"), ("93", "2"), ("72", "1"), ("10", "1"), ("20", "1"), ("11", "2"), ("21", "1"), ("72", "1"), ("10", "2"), ("20", "1"), ("11", "1"), ("21", "1"),
    ("75", "0"), ("98", "1"), ("10", "9"), ("20", "9"),
    ("0", "LWPOLYLINE"), ("5", "B"), ("6", "Dashed"), ("62", "7"), ("70", "1"), ("10", "0"), ("20", "0"), ("10", "1"), ("20", "1"),
    ("0", "LWPOLYLINE"), ("5", "C"), ("10", "0"), ("20", "0"), ("42", "0.5"), ("10", "1"), ("20", "1"),
    ("0", "POINT"), ("5", "D"), ("10", "x"), ("20", "1"),
    ("0", "POINT"), ("5", "E"), ("10", "1"),
    ("0", "POINT"), ("5", "F"), ("oops", "1"), ("10", "1"),
    ("0", "POINT"), ("5", "G"), ("10", "5"), ("20", "6"),
    ("0", "ENDSEC"), ("0", "EOF"),
]


def test_damaged_entities_cost_no_other_one():
    rows = {r["handle"]: r for r in dxf.parse_dxf("\r\n".join(f"{code}\r\n{value}" for code, value in DAMAGED_PAIRS))}
    rings = {h: [[(v["x"], v["y"]) for v in ring] for ring in r["rings"]] for h, r in rows.items() if "rings" in r}
    assert rings == {"A": [[(0, 0), (4, 0), (4, 4), (0, 0)], [(1, 1), (2, 1), (1, 1)]], "B": [[(0, 0), (1, 1), (0, 0)]], "G": [[(5, 6)]]}
    assert {h: r["problem"] for h, r in rows.items() if "problem" in r} == {
        "C": "unsupported geometry: curved segment", "D": "damaged geometry", "E": "damaged geometry", "F": "damaged geometry",
    }
    assert rows["A"]["layer"] == " BUILDING A " and dict(rows["B"]["attrs"])["Linetype"] == "Dashed"


def test_large_drawings_are_read_in_parts(spark):
    root = tempfile.mkdtemp(prefix="hydrant-large-")
    body = DRAWING_PAIRS[2:-2] * 40
    for name, end in (("a.dxf", "\n"), ("b.dxf", "\r\n")):
        pairs = [*DAMAGED_PAIRS[:9], *[(c, f"{v}-{k}" if c == "5" else v) for k, (c, v) in enumerate(body)], *DRAWING_PAIRS[-2:]]
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(end.join(f"{code}{end}{value}" for code, value in pairs) + end)
    columns = ["path", "handle", "kind", "layer", F.to_json("attrs").alias("attrs"), "rings", "problem"]
    whole = dxf.decode_cad_files(spark, root).select(columns)
    kept = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for size in ("997", "5003"):
        for name in kept:
            spark.conf.set(name, size)
        parts = dxf.decode_cad_files(spark, root, whole_bytes=100).select(columns).collect()
        assert sorted(map(repr, parts)) == sorted(map(repr, whole.collect())) and len(parts) == 400
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_large_gpkg_files_are_read_in_parts(spark):
    root = tempfile.mkdtemp(prefix="hydrant-parts-")
    # made-up features; their numbers have a gap
    _gpkg(os.path.join(root, "a.gpkg"), [("node", ["id", "colour"], [(k + 9000 * (k > 7000), f"N{k}", "red") for k in range(12000)]), ("link", ["id"], [(3, "L")])])
    deliveries = spark.createDataFrame([("a.gpkg", "b1")], "path string, batch_id string")
    columns = ["batch_id", "path", "layer", "fid", "id", F.to_json("fields"), "problem"]
    read = lambda folder, **how: gpkg.read_features(spark, folder, deliveries, columns={"NODE": ["id"], "LINK": ["id"]}, **how).select(columns)
    parts = read(root, part_bytes=1000)
    held = parts.groupBy(F.spark_partition_id()).count().where("count > 5001").count()
    # a store that only Spark reads
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.parts.link./in", f"file://{root}")
    rows = sorted(map(repr, parts.collect()))
    assert rows == sorted(map(repr, read(root).collect())) == sorted(map(repr, read("viewfs://parts/in").collect()))
    assert len(rows) == 12001 and held == 0


def _wkb(code, *values):
    return b"GP\0\1" + struct.pack("<iBI", 25831, 1, code) + b"".join(struct.pack("<I" if isinstance(v, int) else "<d", v) for v in values)
