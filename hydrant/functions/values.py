"""Coercion of raw text values to staging types, as Spark column expressions.

Delivered files carry every value as text.  The rules:

* a value that is null, ``''`` or ``'NULL'`` (exactly) is null;
* after trimming spaces, an integer is an optional sign and digits within
  the type's range; a double is a decimal with ``.`` and an optional
  exponent; a boolean is one of ``true t yes y 1`` / ``false f no n 0``
  ignoring case; a timestamp is ``yyyy-mm-dd`` or ``yyyy/mm/dd`` with an
  optional `` hh:mm:ss`` and fraction, cut to the second; a point is
  ``POINT (x y)`` or ``POINT Z (x y z)`` (keywords in any case, free spacing);
* anything else converts to null, which callers report as a bad value.

Everything is a regular expression plus a ``try_`` cast, so the work stays in
the JVM and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers that mean "no value" in delivered text.
NULL_MARKERS = ("", "NULL")

_INT = r"^[+-]?[0-9]+\z"
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DOUBLE = rf"^{_NUM}\z"
# Accepted spellings of true and false, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")
_DATE = r"^([0-9]{4})(-|/)([0-9]{2})\2([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?)?\z"
_POINT = rf"(?i)^POINT\s*(Z?)\s*\(\s*({_NUM})\s+({_NUM})(?:\s+({_NUM}))?\s*\)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_rule(v) -> Column:
    """The raw value, or null when it is one of the empty markers."""
    c = _col(v)
    return F.when(c.isNull() | c.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(c)


def to_integer(v, spark_type: str = "int") -> Column:
    """An integer of the given type (``smallint``, ``int``, ``bigint``) or null."""
    t = F.trim(null_rule(v))
    return F.when(t.rlike(_INT), t.try_cast(spark_type))


def to_double(v) -> Column:
    t = F.trim(null_rule(v))
    return F.when(t.rlike(_DOUBLE), t.try_cast("double"))


def to_boolean(v) -> Column:
    t = F.lower(F.trim(null_rule(v)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def to_timestamp(v) -> Column:
    """A timestamp without zone, cut to the whole second, from the two accepted date layouts."""
    t = F.trim(null_rule(v))

    # Once the whole text is known to fit, every part has its place in it.
    def part(start: int, length: int = 2, default: str | None = None) -> Column:
        p = F.substring(t, start, length)
        return (p if default is None else F.when(p == "", F.lit(default)).otherwise(p)).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6), part(9), part(12, default="0"), part(15, default="0"), part(18, default="0"))
    return F.when(t.rlike(_DATE), made)


def to_point(v) -> Column:
    """``struct<x, y>`` from WKT ``POINT (x y)`` or ``POINT Z (x y z)``; z is dropped."""
    t = F.trim(null_rule(v))
    ok = t.rlike(_POINT)
    has_z = F.regexp_extract(t, _POINT, 1) != ""
    z = F.regexp_extract(t, _POINT, 4)
    shape_ok = ok & (has_z == (z != ""))
    x = F.regexp_extract(t, _POINT, 2).try_cast("double")
    y = F.regexp_extract(t, _POINT, 3).try_cast("double")
    return F.when(shape_ok & x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


_LINE = rf"(?i)^LINESTRING\s*(Z?)\s*\((.*)\)\z"
_VERTEX = rf"^\s*({_NUM})\s+({_NUM})(?:\s+({_NUM}))?\s*\z"


def to_line(v) -> Column:
    """``array<struct<x, y>>`` from WKT ``LINESTRING (x y, ...)`` (z dropped); null when any vertex is malformed."""
    t = F.trim(null_rule(v))
    body = F.regexp_extract(t, _LINE, 2)
    parts = F.split(body, ",")
    vertices = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(_VERTEX),
            F.struct(F.regexp_extract(p, _VERTEX, 1).try_cast("double").alias("x"), F.regexp_extract(p, _VERTEX, 2).try_cast("double").alias("y")),
        ),
    )
    ok = t.rlike(_LINE) & (F.trim(body) != "") & F.forall(vertices, lambda x: x.isNotNull())
    return F.when(ok, vertices)


def to_geometry(v, is_point: bool) -> Column:
    """Staging geometry from WKT: a point for point layers, a vertex list for line layers."""
    return to_point(v) if is_point else to_line(v)


# Staging fields of raw GeoPackage features and their types.
RAW_FIELD_TYPES = {
    "id": "string",
    "nodecat_id": "string",
    "connecat_id": "string",
    "customer_code": "string",
    "streetname": "string",
    "observ": "string",
    "state": "smallint",
    "state_type": "smallint",
    "expl_id": "int",
    "sector_id": "int",
    "dma_id": "int",
    "muni_id": "int",
    "postnumber": "int",
    "elevation": "double",
    "undelete": "boolean",
    "publish": "boolean",
    "builtdate": "timestamp_ntz",
    "geom": "point",
}


def convert(v, spark_type: str) -> Column:
    """The raw value converted to one staging type under the rules above."""
    if spark_type == "string":
        return null_rule(v)
    if spark_type in ("smallint", "int", "bigint"):
        return to_integer(v, spark_type)
    if spark_type == "double":
        return to_double(v)
    if spark_type == "boolean":
        return to_boolean(v)
    if spark_type == "timestamp_ntz":
        return to_timestamp(v)
    if spark_type == "point":
        return to_point(v)
    raise ValueError(f"no conversion to {spark_type}")
