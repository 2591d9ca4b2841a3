"""Reading GeoPackage files into layer lists and raw per-field text values, on the executors.

A GeoPackage is an SQLite database.  Spark's ``binaryFile`` source hands each
file's bytes to a task, which opens them as an in-memory database
(``sqlite3`` deserialisation, no temporary file) and emits rows.  Files that
cannot be opened become problem rows instead of failing the job.

``read_features`` opens files of a mounted file system in place, so that a large
one is read by many tasks, each with a range of its features.

Feature layers are the ``gpkg_contents`` rows with ``data_type = 'features'``
in registration order; the first is the layer taken by default.

``read_fields`` gives every value as text, geometry as WKT.  ``read_features``
gives one row per feature, with its shape and vertices beside its other fields.
"""

from __future__ import annotations

import sqlite3
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.sources.paths import _strip_scheme, relative_column, relative_path

LAYER_SCHEMA = "path string, layer string, n_features bigint, is_default boolean, problem string"
FEATURE_SCHEMA = "batch_id string, path string, layer string, fid bigint, fields map<string,string>, shape string, vertices array<struct<x:double,y:double>>, problem string"
FIELD_SCHEMA = "path string, layer string, fid bigint, field string, value string, problem string"


_TEXT = partial(str, encoding="utf-8", errors="replace")


def _open(content: bytes) -> sqlite3.Connection:
    con = sqlite3.connect(":memory:")
    con.text_factory = _TEXT
    con.deserialize(bytes(content))
    return con


def _open_in_place(uri: str) -> sqlite3.Connection:
    con = sqlite3.connect(f"file:{quote(_strip_scheme(uri))}?mode=ro&immutable=1", uri=True)
    con.text_factory = _TEXT
    return con


def feature_layers(con: sqlite3.Connection) -> list[str]:
    rows = con.execute("SELECT table_name FROM gpkg_contents WHERE data_type = 'features' ORDER BY rowid").fetchall()
    return [r[0] for r in rows]


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


#: Names of shapes by their number in well-known binary.
_SHAPES = {1: "point", 2: "line", 3: "polygon", 4: "multipoint", 5: "multiline", 6: "multipolygon", 7: "collection"}


def _wkb_shape(buf: bytes, offset: int = 0) -> tuple[str, list[tuple[float, float]] | None, int]:
    """Shape name, x and y of the vertices, and where the shape ends; z and m are dropped.

    A multi-part shape with one part is that part.  Shapes without a plain list of vertices have none here.
    """
    order = "<" if buf[offset] == 1 else ">"
    (code,) = struct.unpack_from(order + "I", buf, offset + 1)
    base, thousands = code % 1000 & 0xFF, (code & 0xFFFF) // 1000
    dims = 2 + (bool(code & 0x80000000) + bool(code & 0x40000000) or {1: 1, 2: 1, 3: 2}.get(thousands, 0))
    name, pos = _SHAPES.get(base, f"shape {base}"), offset + 5
    if base in (1, 2):
        n = 1
        if base == 2:
            (n,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
        flat = struct.unpack_from(order + "d" * dims * n, buf, pos)
        return name, list(zip(flat[::dims], flat[1::dims])), pos + 8 * dims * n
    if base in (4, 5) and struct.unpack_from(order + "I", buf, pos) == (1,):
        return _wkb_shape(buf, pos + 4)
    return name, None, len(buf)


def geometry_shape(blob: bytes) -> tuple[str | None, list[tuple[float, float]] | None]:
    """Shape and vertices of a GeoPackage geometry blob (header ``GP``, then WKB); an empty one has neither."""
    if blob[:2] != b"GP":
        return _wkb_shape(blob)[:2]
    flags = blob[3]
    if flags & 0x10:
        return None, None
    return _wkb_shape(blob, 8 + {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}.get((flags >> 1) & 0x07, 0))[:2]


def geometry_text(blob: bytes) -> str | None:
    """WKT of a geometry blob that is a point or a line."""
    shape, vertices = geometry_shape(blob)
    if shape is None:
        return "POINT EMPTY"
    if vertices is None:
        return None
    text = ", ".join(f"{x!r} {y!r}" for x, y in vertices)
    return f"POINT ({text})" if shape == "point" else f"LINESTRING ({text})"


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bytes):
        return geometry_text(v)
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _layers(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for uri, content in zip(pdf["path"], pdf["content"]):
                path = relative_path(uri, root)
                try:
                    con = _open(content)
                    for i, layer in enumerate(feature_layers(con)):
                        (n,) = con.execute(f"SELECT count(*) FROM {_quote(layer)}").fetchone()
                        out.append((path, layer, n, i == 0, None))
                    con.close()
                except Exception as exc:
                    out.append((path, None, None, None, f"unreadable: {exc}"))
            yield pd.DataFrame(out, columns=["path", "layer", "n_features", "is_default", "problem"])

    return run


def _fields(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for uri, content in zip(pdf["path"], pdf["content"]):
                path = relative_path(uri, root)
                out = []
                try:
                    con = _open(content)
                    for layer in feature_layers(con):
                        cur = con.execute(f"SELECT * FROM {_quote(layer)}")
                        names = [d[0] for d in cur.description]
                        key = names.index("fid") if "fid" in names else None
                        for n_row, row in enumerate(cur):
                            fid = row[key] if key is not None else n_row + 1
                            for name, value in zip(names, row):
                                if name == "fid" or value is None:
                                    continue
                                out.append((path, layer, fid, name, _text(value), None))
                    con.close()
                except Exception as exc:
                    out.append((path, None, None, None, None, f"unreadable: {exc}"))
                yield pd.DataFrame(out, columns=["path", "layer", "fid", "field", "value", "problem"])

    return run


def _moment(value: str) -> str:
    """A GeoPackage date and time as text with a space between both and no zone, which is always UTC."""
    return value.replace("T", " ", 1).removesuffix("Z")


#: Features that are handed over at once.
_BATCH = 5000

#: Bytes of a file for which its layers are cut into one more range.
_PART_BYTES = 1 << 24

_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_FEATURE_TYPES = {
    "batch_id": pa.string(),
    "path": pa.string(),
    "layer": pa.string(),
    "fid": pa.int64(),
    "fields": pa.map_(pa.string(), pa.string()),
    "shape": pa.string(),
    "vertices": pa.list_(_VERTEX),
    "problem": pa.string(),
}


def _texts(values: tuple, declared: str) -> pa.Array:
    """One field of many features as text, with null for geometry."""
    if declared in ("DATETIME", "DATE"):
        values = [_moment(v) if isinstance(v, str) else v for v in values]
    kinds = set(map(type, values)) - {type(None)}
    if kinds == {int}:
        return pa.array(values, pa.int64()).cast(pa.string())
    if bytes in kinds:
        values = [(None if v[:2] == b"GP" else v.hex()) if isinstance(v, bytes) else _text(v) for v in values]
    elif not kinds <= {str}:
        values = [None if v is None else _text(v) for v in values]
    return pa.array(values, pa.string())


def _filled(names: list[str], texts: list[pa.Array], n: int) -> pa.MapArray:
    """A map for each of ``n`` features from the names of its fields to their texts, without nulls."""
    values = pa.array(chain.from_iterable(zip(*(t.to_pylist() for t in texts))), pa.string(), size=n * len(texts))
    there = values.is_valid().to_numpy(zero_copy_only=False)
    ends = there.reshape(n, len(texts)).sum(axis=1).cumsum()
    keys = pa.array(names, pa.string()).take(pa.array(np.tile(np.arange(len(names)), n)[there]))
    return pa.MapArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), keys, values.drop_null())


def _vertex_lists(found: list[list[tuple[float, float]] | None]) -> pa.ListArray:
    xy = np.array(list(chain.from_iterable(v for v in found if v)), float).reshape(-1, 2)
    ends = np.cumsum([0, *(len(v) if v else 0 for v in found)])
    vertices = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], fields=list(_VERTEX))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), vertices, mask=pa.array([v is None for v in found], pa.bool_()))


def _layer_features(con: sqlite3.Connection, layer: str, first: int | None, last: int | None, columns: Sequence[str]) -> Iterator[tuple[int, dict]]:
    """Number and columns of some features at a time, those from row ``first`` to ``last`` if given; damaged geometry is a problem, and the rest is kept."""
    declared = {name: kind.upper() for _, name, kind, *_ in con.execute(f"PRAGMA table_info({_quote(layer)})")}
    part, ends = ("", ()) if first is None else (" WHERE _rowid_ BETWEEN ? AND ?", (first, last))
    cursor = con.execute(f"SELECT * FROM {_quote(layer)}{part}", ends)
    names, read, error = [d[0] for d in cursor.description], 0, None
    while error is None:
        rows = []
        try:
            rows.extend(islice(cursor, _BATCH))
        except sqlite3.Error as damaged:
            error = damaged  # raised after the features before it are handed over
        if not rows:
            break
        n, values_of = len(rows), list(zip(*rows))
        out, fields, texts = {"fid": list(range(read + 1, read + n + 1))}, [], []
        shapes, vertices, problems = [None] * n, [None] * n, [None] * n
        read += n
        for name, values in zip(names, values_of):
            if name == "fid":
                out["fid"] = values
                continue
            text = _texts(values, declared[name])
            if name in columns:
                out[name] = text
            else:
                fields.append(name)
                texts.append(text)
            for k, value in enumerate(values) if bytes in set(map(type, values)) else ():
                if isinstance(value, bytes) and value[:2] == b"GP":
                    try:
                        shapes[k], vertices[k] = geometry_shape(value)
                    except (struct.error, IndexError) as damaged:
                        shapes[k], problems[k] = "damaged", f"damaged geometry: {damaged}"
        yield n, out | {"fields": _filled(fields, texts, n), "shape": shapes, "vertices": _vertex_lists(vertices), "problem": problems}
    if error is not None:
        raise error


def _ranges(con: sqlite3.Connection, layer: str, most: int) -> list[tuple[int | None, int | None]]:
    """A layer cut into at most so many ranges of row numbers; one without ends if its features have no numbers of their own."""
    name = _quote(layer)
    if most > 1 and any(column == "fid" and key for _, column, _, _, _, key in con.execute(f"PRAGMA table_info({name})")):
        try:
            first, last = con.execute(f"SELECT (SELECT min(_rowid_) FROM {name}), (SELECT max(_rowid_) FROM {name})").fetchone()
        except sqlite3.OperationalError:  # a table without row numbers
            return [(None, None)]
        if first is not None:
            step = max(_BATCH, -(-(last - first + 1) // most))
            return [(k, min(k + step - 1, last)) for k in range(first, last + 1, step)]
    return [(None, None)]


_PART_SCHEMA = "path string, batch_id string, layer string, first bigint, last bigint, problem string"


def _parts(part_bytes: int):
    """The ranges of all layers of each file, or a problem if it cannot be opened."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            rows = []
            for uri, batch_id, length in zip(*(files.column(c).to_pylist() for c in ("path", "batch_id", "length"))):
                own = {"path": uri, "batch_id": batch_id}
                try:
                    con = _open_in_place(uri)
                    rows += [own | {"layer": layer, "first": a, "last": b} for layer in feature_layers(con) for a, b in _ranges(con, layer, -(-length // part_bytes))]
                    con.close()
                except sqlite3.Error as exc:
                    rows.append(own | {"problem": f"unreadable: {exc}"})
            kinds = {name: pa.int64() if kind == "bigint" else pa.string() for name, kind in (c.split() for c in _PART_SCHEMA.split(", "))}
            yield pa.RecordBatch.from_arrays([pa.array([r.get(name) for r in rows], kind) for name, kind in kinds.items()], names=list(kinds))

    return run


def _features(root: str, columns: Mapping[str, Sequence[str]], names: Sequence[str]):
    """Features of whole files given by their ``content``, or of the parts that ``_parts`` names."""
    types = _FEATURE_TYPES | dict.fromkeys(names, pa.string())

    def batch(n: int, **values) -> pa.RecordBatch:
        given = [values.get(name) for name in types]
        arrays = [pa.nulls(n, kind) if v is None else v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(given, types.values())]
        return pa.RecordBatch.from_arrays(arrays, names=list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            whole = "content" in files.schema.names
            for k, (uri, batch_id) in enumerate(zip(files.column("path").to_pylist(), files.column("batch_id").to_pylist())):
                path = relative_path(uri, root)
                problem = None if whole else files.column("problem")[k].as_py()
                try:
                    if problem is None:
                        con = _open(files.column("content")[k].as_buffer()) if whole else _open_in_place(uri)
                        parts = [(layer, None, None) for layer in feature_layers(con)] if whole else [tuple(files.column(c)[k].as_py() for c in ("layer", "first", "last"))]
                        for layer, first, last in parts:
                            for n, found in _layer_features(con, layer, first, last, columns.get(layer.upper(), ())):
                                yield batch(n, batch_id=[batch_id] * n, path=[path] * n, layer=[layer] * n, **found)
                        con.close()
                except sqlite3.Error as exc:
                    problem = f"unreadable: {exc}"
                if problem is not None:
                    yield batch(1, batch_id=[batch_id], path=[path], problem=[problem])

    return run


#: In stores that only Spark reads, larger files do not fit one row; they are reported instead of read.
MAX_BYTES = (1 << 31) - 1


def read_features(
    spark: SparkSession, root: str, deliveries: DataFrame, pattern: str = "*.gpkg", columns: Mapping[str, Sequence[str]] = {}, part_bytes: int = _PART_BYTES
) -> DataFrame:
    """Every feature of every layer below ``root``, and a row with a ``problem`` for each file or geometry that cannot be read.

    ``deliveries`` names the ``batch_id`` of each file by its ``path``; it is null for files that no delivery names.
    ``fields`` maps field names to values as text, without nulls.  ``shape`` is
    ``point`` or ``line`` where there are ``vertices``, and names any other shape.
    ``columns`` names fields of layers (in upper case) that get a column of their own, which is quicker to read than the map.

    On a mounted file system each task reads some ranges of the features, one for every ``part_bytes`` of
    a file.  Files in other stores are read whole, each by one task.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
    names = list(dict.fromkeys(chain.from_iterable(columns.values())))
    schema = ", ".join([FEATURE_SCHEMA, *(f"`{name}` string" for name in names)])
    # Without the content column only names and sizes are read.
    mounted = all(uri.startswith("file:") for uri, in files.select("path").take(1))
    # Joined to the files, not to their features: these are wide and many.
    known = F.broadcast(deliveries.select(F.col("path").alias("file"), "batch_id").distinct())
    files = files.join(known, relative_column(F.col("path"), root) == F.col("file"), "left")
    if mounted:
        parts = files.select("path", "batch_id", "length").mapInArrow(_parts(part_bytes), _PART_SCHEMA)
        return parts.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(_features(root, columns, names), schema)
    found = files.where(F.col("length") <= MAX_BYTES).select("path", "batch_id", "content").mapInArrow(_features(root, columns, names), schema)
    large = files.where(F.col("length") > MAX_BYTES).select("batch_id", relative_column(F.col("path"), root).alias("path"), F.lit("unreadable: above 2 GB").alias("problem"))
    return found.unionByName(large, allowMissingColumns=True)


def _files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "content")
    )


def list_layers(spark: SparkSession, root: str, pattern: str = "*.gpkg") -> DataFrame:
    """One row per feature layer of every GeoPackage below ``root`` (or a problem row per unreadable file)."""
    return _files(spark, root, pattern).mapInPandas(_layers(root), LAYER_SCHEMA)


def read_fields(spark: SparkSession, root: str, pattern: str = "*.gpkg") -> DataFrame:
    """Every non-null value of every feature layer below ``root`` as ``path, layer, fid, field, value`` text."""
    return _files(spark, root, pattern).mapInPandas(_fields(root), FIELD_SCHEMA)
