"""Reading ASCII DXF drawings into entity rows, on the executors.

A drawing is a list of pairs of lines, a group code and a value.  Drawings up
to ``WHOLE_BYTES`` are decoded whole, each by one task.  Larger ones are read
as lines by Spark's text source, which splits files, and every task decodes
the entities that begin in its part; only entities cut by a border between two
parts are put together afterwards.

Points, lines (``LINE``, ``LWPOLYLINE``, ``POLYLINE``) and polygons (``HATCH``
with polyline or straight-edged boundaries) are read with all their attributes.
Entities that are damaged or of another type keep their row, with a ``problem``
in place of their geometry, and never cost another one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrant.session import stored
from hydrant.sources.paths import relative_column, relative_path

#: Files above this size are split between tasks.
WHOLE_BYTES = 256 << 20

ENTITY_SCHEMA = "path string, position long, handle string, kind string, layer string, attrs map<string,string>, rings array<array<struct<x:double,y:double>>>, problem string"

_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_TYPES = {
    "path": pa.string(),
    "position": pa.int64(),
    "handle": pa.string(),
    "kind": pa.string(),
    "layer": pa.string(),
    "attrs": pa.map_(pa.string(), pa.string()),
    "rings": pa.list_(pa.list_(_VERTEX)),
    "problem": pa.string(),
}

#: Group codes of the attributes that entities of all types share.
ATTRIBUTES = {8: "Layer", 5: "EntityHandle", 6: "Linetype", 62: "Color", 1: "Text"}
#: Codes that may occur several times, which are joined.
SUBCLASS, FIRST_EXTENDED = 100, 1000

KINDS = {"POINT": "point", "LINE": "line", "LWPOLYLINE": "line", "POLYLINE": "line", "HATCH": "polygon"}

Pair = tuple[int, str]
Ring = list[tuple[float, float]]


def _number(text: str | None) -> float:
    """A coordinate; whatever is no number counts as missing."""
    try:
        return float(text)
    except (TypeError, ValueError):
        return math.nan


def _vertices(pairs: Iterable[Pair], x: int = 10, y: int = 20) -> Ring:
    """Vertices in order: each begins with its x, and without a y stays incomplete."""
    out: list[list[float]] = []
    for code, value in pairs:
        if code == x:
            out.append([_number(value), math.nan])
        elif code == y and out:
            out[-1][1] = _number(value)
    return [(a, b) for a, b in out]


def _straight(pairs: list[Pair]) -> None:
    if any(code == 42 and _number(value) for code, value in pairs):
        raise ValueError("curved segment")


def _closed(ring: Ring, closed: bool) -> Ring:
    return [*ring, ring[0]] if closed and ring and ring[0] != ring[-1] else ring


def _value(pairs: list[Pair], code: int, default: str | None = None) -> str | None:
    return next((value for c, value in pairs if c == code), default)


def _flag(pairs: list[Pair], code: int) -> int:
    found = _number(_value(pairs, code, "0"))
    return 0 if math.isnan(found) else int(found)


def _hatch_rings(pairs: list[Pair]) -> list[Ring]:
    """The boundaries of a hatch: pairs from one path flag (92) to the next, up to the pattern data (75)."""
    starts = [i for i, (code, _) in enumerate(pairs) if code == 92]
    end = next((i for i, (code, _) in enumerate(pairs) if code == 75), len(pairs))
    rings = []
    for first, last in zip(starts, [*starts[1:], end]):
        path = pairs[first:last]
        if _flag(path, 92) & 2:
            _straight(path)
            rings.append(_closed(_vertices(path), bool(_flag(path, 73))))
        elif all(value.strip() == "1" for code, value in path if code == 72):  # straight edges, each with its two ends
            begins, ends = _vertices(path), _vertices(path, 11, 21)
            rings.append([*begins, *ends[-1:]])
        else:
            raise ValueError("curved boundary")
    return rings


def _geometry(kind: str, pairs: list[Pair], parts: list[list[Pair]]) -> list[Ring]:
    if kind == "POINT":
        return [_vertices(pairs)[:1]]
    if kind == "LINE":
        return [_vertices(pairs)[:1] + _vertices(pairs, 11, 21)[:1]]
    if kind == "HATCH":
        return _hatch_rings(pairs)
    for part in (pairs, *parts):
        _straight(part)
    ring = _vertices(pairs) if kind == "LWPOLYLINE" else [v for part in parts for v in _vertices(part)[:1]]
    return [_closed(ring, bool(_flag(pairs, 70) & 1))]


def entity(pairs: list[Pair]) -> dict:
    """The row of an entity: its type's pair, its own pairs, then those of its vertices if they are entities themselves."""
    cuts = [i for i, (code, _) in enumerate(pairs) if code == 0]
    own, *parts = (pairs[a:b] for a, b in zip(cuts, [*cuts[1:], len(pairs)]))
    name, own = own[0][1].strip(), own[1:]
    attrs = {label: _value(own, code) for code, label in ATTRIBUTES.items()}
    attrs["SubClasses"] = ":".join(value for code, value in own if code == SUBCLASS) or None
    attrs["ExtendedEntity"] = " ".join(value for code, value in own if code >= FIRST_EXTENDED) or None
    row = {"handle": attrs["EntityHandle"], "kind": KINDS.get(name), "layer": attrs["Layer"], "attrs": [(k, v) for k, v in attrs.items() if v is not None]}
    if name not in KINDS:
        return {**row, "problem": f"unsupported entity {name}"}
    try:
        rings = _geometry(name, own, parts)
    except ValueError as unfit:
        return {**row, "problem": f"unsupported geometry: {unfit}"}
    if not any(rings) or not all(math.isfinite(c) for ring in rings for vertex in ring for c in vertex):
        return {**row, "problem": "damaged geometry"}
    return {**row, "rings": [[{"x": x, "y": y} for x, y in ring] for ring in rings]}


_NAME = re.compile(r"[A-Z0-9_]+\s*")


def pairs_of(lines: list[str]) -> Iterator[Pair]:
    """Pairs of group codes and values; after a line that is no code, reading goes on at the next entity."""
    i = 0
    while i + 1 < len(lines):
        code = lines[i].strip()
        if code.lstrip("-").isdecimal():
            yield int(code), lines[i + 1]
            i += 2
        else:
            i += 1
            while i + 1 < len(lines) and not (lines[i].strip() == "0" and _NAME.fullmatch(lines[i + 1])):
                i += 1


def entities(pairs: Iterable[Pair]) -> Iterator[list[Pair]]:
    """The pairs of each entity of the ENTITIES section, vertex entities with the line that they belong to."""
    section, current = None, []
    for code, value in pairs:
        name = value.strip() if code == 0 else None
        if name in ("VERTEX", "SEQEND") and current and current[0][1].strip() == "POLYLINE":
            current.append((code, value))
        elif name:
            if current:
                yield current
            current = [(code, value)] if section == "ENTITIES" and name not in ("SECTION", "ENDSEC", "EOF") else []
            section = None if name in ("SECTION", "ENDSEC") else section
        elif section is None and code == 2:
            section = value.strip()
        elif current:
            current.append((code, value))
    if current:
        yield current


def _lines(text: str) -> list[str]:
    return re.split("\r\n|\n|\r", text)


def drawing_text(content: bytes) -> str:
    """A drawing's text: UTF-8, or the Western code page in which older programs write."""
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("cp1252", "replace")


def parse_dxf(text: str) -> list[dict]:
    """Entity rows of one drawing, or a problem if it has no section of entities."""
    pairs = list(pairs_of(_lines(text)))
    if not any(code == 2 and value.strip() == "ENTITIES" for code, value in pairs):
        return [{"problem": "unreadable: no entities"}]
    return [{"position": k, **entity(own)} for k, own in enumerate(entities(pairs))]


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(name) for r in rows], kind) for name, kind in _TYPES.items()], names=list(_TYPES))


def _decode_files(root: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for uri, content in zip(files.column("path"), files.column("content")):
                path = relative_path(uri.as_py(), root)
                yield _batch([{"path": path, **row} for row in parse_dxf(drawing_text(content.as_py()))])

    return decode


def _whole_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entities that lie whole in a part of a file; lines before the first and from the last one on are passed on as text.

    Columns: path, part, line (its number in the file), value.  Rows come in order of path and line.
    """
    held: list[tuple[int, str]] = []
    of = None

    def split(path: str, part: int) -> pa.RecordBatch:
        # Parts can begin with a value, so codes are told by the line's number.  If a part ends
        # between a code and its value, the next entity's lines follow those of the last one here.
        starts = [i for i, (n, value) in enumerate(held[:-1]) if n % 2 == 0 and value.strip() == "0" and held[i + 1][1].strip() not in ("VERTEX", "SEQEND")]
        first, last = (starts[0], starts[-1]) if starts else (len(held), len(held))
        rows = []
        for a, b in zip(starts, starts[1:]):
            rows.append({"path": path, "position": held[a][0], **entity(list(pairs_of([value for _, value in held[a:b]])))})
        for a, b in ((0, first), (last, len(held))):
            if a < b:
                rows.append({"path": path, "position": held[a][0], "handle": "\n".join(value for _, value in held[a:b]), "problem": "begins here" if a == last and starts else "goes on"})
        return _batch(rows)

    for batch in batches:
        for path, part, line, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, part) != of:
                if held:
                    yield split(*of)
                of, held = (path, part), []
            held.append((line, value))
    if held:
        yield split(*of)


def _join_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, position, text in zip(*(c.to_pylist() for c in batch.columns)):
            pairs = chain([(0, "SECTION"), (2, "ENTITIES")], pairs_of(text.split("\n")))
            rows += [{"path": path, "position": position + k, **entity(own)} for k, own in enumerate(entities(pairs))]
        yield _batch(rows)


def _large_files(spark: SparkSession, root: str, pattern: str, above: int) -> DataFrame:
    """Entities of files above a size, each file read by as many tasks as it has parts; these files are read as UTF-8."""
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root)
    meta = F.col("_metadata")
    lines = text.where(meta["file_size"] > above).select(relative_column(meta["file_path"], root).alias("path"), meta["file_block_start"].alias("part"), F.monotonically_increasing_id().alias("n"), "value")
    parts = lines.groupBy("path", "part").agg(F.min("n").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("part")) - F.col("lines")
    # One row for each part of a file, so Spark sends this side to all tasks.
    numbered = lines.join(stored(parts.withColumn("before", before), "parts").drop("lines"), ["path", "part"]).select("path", "part", (F.col("n") - F.col("first") + F.col("before")).alias("line"), "value")
    marks = stored(numbered.where(F.trim("value").isin("SECTION", "ENTITIES", "ENDSEC")).select("path", "line", F.trim("value").alias("mark")), "sections")
    begins = marks.where("mark = 'SECTION'").select("path", (F.col("line") + 2).alias("line")).join(marks.where("mark = 'ENTITIES'"), ["path", "line"]).groupBy("path").agg(F.min("line").alias("begin"))
    ends = marks.where("mark = 'ENDSEC'").join(begins, "path").where("line > begin").groupBy("path", "begin").agg(F.min("line").alias("end"))
    inside = numbered.join(ends, "path").where("line > begin and line < end - 1").select("path", "part", "line", "value")
    found = stored(inside.repartition("path", "part").sortWithinPartitions("path", "part", "line").mapInArrow(_whole_entities, ENTITY_SCHEMA), "entities")
    cut = F.col("problem").isin("begins here", "goes on")
    # A cut entity is the lines where it begins and those that follow until the next one begins.
    order = Window.partitionBy("path").orderBy("position")
    pieces = found.where(cut).withColumn("entity", F.max(F.when(F.col("problem") == "begins here", F.col("position"))).over(order))
    joined = pieces.where("entity is not null").groupBy("path", "entity").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "handle"))), lambda p: p["handle"]), "\n").alias("text"))
    return found.where(F.coalesce(~cut, F.lit(True))).unionByName(joined.mapInArrow(_join_cut, ENTITY_SCHEMA))


def decode_cad_files(spark: SparkSession, root: str, pattern: str = "*.dxf", whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Every entity of every drawing below ``root``: ``path`` (relative), ``position`` in the file's order, ``handle, kind, layer, attrs, rings, problem``.

    ``rings`` holds a polygon's rings, or the vertices of a line or point as the only one.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
    small = files.where(F.col("length") <= whole_bytes).select("path", "content").mapInArrow(_decode_files(root), ENTITY_SCHEMA)
    if files.where(F.col("length") > whole_bytes).select("path").isEmpty():
        return small
    return small.unionByName(_large_files(spark, root, pattern, whole_bytes))


def read_entities(spark: SparkSession, root: str, deliveries: DataFrame, pattern: str = "*.dxf", whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """All entities below ``root`` with an ``id`` and their delivery's columns, read once and kept in the shared folder.

    ``deliveries`` maps each relative ``path`` to its ``batch_id``, and
    may have more columns.  The ``id`` is the path with the entity's handle, or
    its place in the file if it has none, so it is the same in every reading.
    """
    found = decode_cad_files(spark, root, pattern, whole_bytes)
    number = F.concat(F.lit("@"), F.col("position").cast("string"))
    named = found.withColumn("id", F.concat_ws("#", "path", F.coalesce("handle", number)))
    return stored(named.join(deliveries.distinct(), "path", "left"), "drawings")


def shaped(entities: DataFrame) -> DataFrame:
    """Entities with a column ``point``, ``line`` or ``polygon`` for their kind in place of ``rings``."""
    of = lambda kind, value: F.when(F.col("kind") == kind, value).alias(kind)
    line = F.get("rings", 0)
    return entities.select("*", of("point", F.get(line, 0)), of("line", line), of("polygon", F.col("rings"))).drop("rings")


def read_cad_files(spark: SparkSession, root: str, deliveries: DataFrame, pattern: str = "*.dxf") -> tuple[DataFrame, DataFrame]:
    """Sound entities below ``root`` with their delivery's ``batch_id`` and ``srid``, and the problems found."""
    found = shaped(read_entities(spark, root, deliveries.select("path", "batch_id", "srid"), pattern))
    sound = found.where("problem is null").select("id", "path", "handle", "batch_id", "srid", "kind", "layer", "attrs", "point", "line", "polygon")
    return sound, found.where("problem is not null").select("batch_id", "path", "handle", "layer", "problem")
