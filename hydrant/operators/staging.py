"""Staging features read from files: typed columns per feature type, and everything that does not fit them.

A feature arrives with its fields as text, its shape and its vertices.
Fields are bound by name, values converted, and each problem becomes a row of
its own, so one bad value never costs the feature or the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.functions.geometry import LINE_TYPE, POINT_TYPE
from hydrant.functions.values import convert, null_rule
from hydrant.operators.features import BY_NAME, StagedType

_SHARED = """code string, state smallint, state_type smallint, epa_type string, expl_id int, sector_id int, dma_id int,
presszone_id string, dqa_id int, minsector_id int, function_type string, category_type string, fluid_type string,
location_type string, workcat_id string, workcat_id_end string, workcat_id_plan string, buildercat_id string,
ownercat_id string, builtdate timestamp_ntz, enddate timestamp_ntz, annotation string, observ string, comment string,
descript string, link string, muni_id int, district_id int, postcode string, streetname string, postnumber int,
postcomplement string, streetname2 string, postnumber2 int, postcomplement2 string, soilcat_id string, verified string,
undelete boolean, label string, label_x string, label_y string, label_rotation double, publish boolean,
inventory boolean, num_value int, tstamp timestamp_ntz, insert_user string, lastupdate timestamp_ntz,
lastupdate_user string, adate string, adescript string, asset_id string"""

#: Fields of each feature type beside its geometry, with their types.
FIELDS = {
    "NODE": f"id string, nodecat_id string, {_SHARED}, elevation double, arc_id string, parent_id string, staticpressure double",
    "ARC": f"id string, arccat_id string, {_SHARED}, custom_length double",
    "CONNEC": f"id string, connecat_id string, {_SHARED}, elevation double, customer_code string, connec_length double, arc_id string, staticpressure double",
    "LINK": "id string, state smallint, expl_id int",
}

#: What a file can get wrong, with the level at which it is reported.
LEVELS = {"unreadable": 3, "no_delivery": 3, "unknown_layer": 2, "unknown_field": 2, "bad_value": 3, "bad_shape": 3}


def field_types(feature_type: str) -> dict[str, str]:
    """Field name to type, in the order of the staged table."""
    return dict(field.split() for field in FIELDS[feature_type].split(","))


def _shape(t: StagedType) -> Column:
    """The geometry of a feature type from a shape's vertices; null for any other shape."""
    if t.is_point:
        return F.when(F.col("shape") == "point", F.get("vertices", 0)).cast(POINT_TYPE)
    return F.when(F.col("shape") == "line", F.col("vertices")).cast(LINE_TYPE)


#: Fields of each layer that staging knows.
LAYER_FIELDS = {feature_type: tuple(field_types(feature_type)) for feature_type in FIELDS}

_PLACE = ("batch_id", "path", "layer", "fid")


def typed_rows(features: DataFrame, feature_type: str) -> DataFrame:
    """The features of one type with typed fields and ``the_geom``, after ``path, layer, fid``; ``unfit`` lists what does not fit, which is null there.

    ``features`` has ``batch_id, path, layer, fid, shape, vertices`` and the type's fields as text;
    layers carry the name of their feature type.
    """
    t, types = BY_NAME[feature_type], field_types(feature_type)
    checked = [name for name, kind in types.items() if kind != "string"]
    raw = features.where(F.upper("layer") == feature_type)
    # The texts stay beside their values, so that each is converted once for both.
    rows = raw.select(*_PLACE, "shape", _shape(t).alias("the_geom"), *[convert(name, kind).alias(name) for name, kind in types.items()], *[F.col(name).alias(f"_{name}") for name in checked])
    entry = lambda field, value, problem: F.struct(F.lit(field).alias("field"), value.alias("value"), F.lit(problem).alias("problem"))
    unfit = [F.when(F.col(name).isNull() & null_rule(f"_{name}").isNotNull(), entry(name, F.col(f"_{name}"), "bad_value")) for name in checked]
    unfit.append(F.when(F.col("the_geom").isNull() & F.col("shape").isNotNull(), entry("the_geom", F.col("shape"), "bad_shape")))
    return rows.select(*_PLACE, *types, "the_geom", F.array_compact(F.array(*unfit)).alias("unfit"))


def staged_rows(typed: DataFrame, feature_type: str) -> DataFrame:
    """The staged table of one feature type from its ``typed_rows``: ``batch_id``, ``id``, the catalog id, ``the_geom``, then all other fields."""
    names = list(field_types(feature_type))
    if BY_NAME[feature_type].catalog_col is None:  # links keep their geometry last
        return typed.select("batch_id", *names, "the_geom")
    return typed.select("batch_id", *names[:2], "the_geom", *names[2:])


def staging_problems(features: DataFrame, typed: dict[str, DataFrame]) -> DataFrame:
    """Everything that ``staged_rows`` leaves out: ``batch_id, path, layer, fid, field, value, problem``.

    ``typed`` are the ``typed_rows`` of each feature type, and ``fields`` of ``features`` maps the other
    fields to their texts.  Unknown fields are reported once for each file and layer.
    """
    none = F.lit(None).cast("string")
    found = [rows.where(F.size("unfit") > 0).select(*_PLACE, F.inline("unfit")) for rows in typed.values()]
    known = F.upper("layer").isin(*BY_NAME)
    others = features.where(known & (F.size("fields") > 0)).select(*_PLACE, F.explode(F.map_keys("fields")).alias("field"))
    unknown = others.groupBy("batch_id", "path", "layer", "field").agg(F.min("fid").alias("fid"))
    found.append(unknown.select(*_PLACE, "field", none.alias("value"), F.lit("unknown_field").alias("problem")))
    layers = features.where(~known).groupBy("batch_id", "path", "layer").agg(F.min("fid").alias("fid"))
    found.append(layers.select(*_PLACE, none.alias("field"), none.alias("value"), F.lit("unknown_layer").alias("problem")))
    return reduce(DataFrame.unionByName, found)
