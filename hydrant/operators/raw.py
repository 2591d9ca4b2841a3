"""Raw GeoPackage fields: binding by name, coercion, findings and attribute maps.

Raw features arrive as one row per ``(path, layer, fid, field)`` with the
value as text.  Staging binds known fields by name into typed columns; values
that do not convert and fields staging does not know become findings instead
of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.functions.values import RAW_FIELD_TYPES, convert, null_rule, to_geometry, to_point

FEATURE_KEY = ("path", "layer", "fid")


def conform_features(raw: DataFrame) -> DataFrame:
    """One typed row per raw feature, with a column per known field (``geom`` becomes ``the_geom``).

    Fields are pivoted with conditional aggregates, a partial aggregation, and
    converted once per feature and field.
    """
    pivot = raw.groupBy(*FEATURE_KEY).agg(*[F.max(F.when(F.col("field") == name, F.col("value"))).alias(f"_raw_{name}") for name in RAW_FIELD_TYPES])
    cols = []
    for name, spark_type in RAW_FIELD_TYPES.items():
        out = "the_geom" if name == "geom" else name
        cols.append(convert(F.col(f"_raw_{name}"), spark_type).alias(out))
    return pivot.select(*FEATURE_KEY, *cols)


def _converts_to_null(field, value):
    """True when a known, typed field's non-null value does not convert."""
    expr = None
    for name, spark_type in RAW_FIELD_TYPES.items():
        if spark_type == "string":
            continue
        cond = F.col(field) == name
        bad = convert(value, spark_type).isNull()
        expr = F.when(cond, bad) if expr is None else expr.when(cond, bad)
    return expr.otherwise(F.lit(False))


def value_findings(raw: DataFrame) -> DataFrame:
    """Bad values (level 3) and fields unknown to staging (level 2, one per path, layer and field)."""
    known = list(RAW_FIELD_TYPES)
    typed = raw.filter(F.col("field").isin(*known) & null_rule("value").isNotNull())
    bad = typed.filter(_converts_to_null("field", F.col("value"))).select(
        "path", "layer", "fid", "field", "value", F.lit("bad_value").alias("kind"), F.lit(3).alias("level")
    )
    unknown = (
        raw.filter(~F.col("field").isin(*known))
        .select("path", "layer", "field")
        .distinct()
        .select(
            "path",
            "layer",
            F.lit(None).cast("bigint").alias("fid"),
            "field",
            F.lit(None).cast("string").alias("value"),
            F.lit("unknown_field").alias("kind"),
            F.lit(2).alias("level"),
        )
    )
    return bad.unionByName(unknown)


def pack_attributes(raw: DataFrame) -> DataFrame:
    """One text map per raw feature: every field name to its value, empty markers as null entries.

    A feature's fields are few, so collecting them per feature is bounded.
    """
    g = raw.groupBy(*FEATURE_KEY).agg(F.map_from_entries(F.collect_list(F.struct(F.col("field"), null_rule("value")))).alias("attrs"))
    return g.select(*FEATURE_KEY, "attrs", F.size("attrs").cast("int").alias("n_fields"))


def stage_table(df: DataFrame, wkt_col: str, is_point: bool, srid: int | None = None) -> DataFrame:
    """Stage an already open layer: its WKT column becomes ``the_geom`` and the layer's SRID is recorded.

    Rows whose text is not a valid geometry of the layer's kind keep a null
    ``the_geom`` and ``geom_parsed`` false, for the checks to report.
    """
    geom = to_geometry(F.col(wkt_col), is_point)
    out = df.withColumn("the_geom", geom).withColumn("geom_parsed", F.col("the_geom").isNotNull()).withColumn("srid", F.lit(srid).cast("int"))
    return out if wkt_col == "the_geom" else out.drop(wkt_col)


def stage_wkt(raw: DataFrame, field: str = "geom") -> DataFrame:
    """Point geometry parsed from WKT text of one field; ``parsed`` tells whether it was a valid point."""
    rows = raw.filter(F.col("field") == field)
    pt = to_point(F.col("value"))
    return rows.select(*FEATURE_KEY, pt.alias("the_geom"), pt.isNotNull().alias("parsed"))
