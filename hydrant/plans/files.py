"""Jobs that start from delivered files.

``deliveries`` names for each file, by its ``path`` below the folder, the
``batch_id`` that it belongs to.  Files are decoded once; their contents are
written as staged tables per delivery, and all checks read these.  Running a
delivery again replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.operators import checks, staging, verdicts
from hydrant.operators.features import STAGED_TYPES
from hydrant.plans import drawings
from hydrant.session import checkpoint_root, stored
from hydrant.sources import dxf, gpkg, sinks


def _unread(found: DataFrame) -> DataFrame:
    """Files and items that could not be read or belong to no delivery, as problems."""
    strange = found.where(F.col("batch_id").isNull() & F.col("problem").isNull()).select("path").distinct()
    return found.where("problem is not null").unionByName(strange.withColumn("problem", F.lit("no_delivery")), allowMissingColumns=True)


def stage_gpkg(spark: SparkSession, root: str, deliveries: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Stage all GeoPackages below ``root``: the four staged tables by feature type.

    They are written to ``out_dir`` under the names of the staged tables, and
    everything that did not fit to ``staging_problems``, both per delivery.
    """
    found = stored(gpkg.read_features(spark, root, deliveries, columns=staging.LAYER_FIELDS), "gpkg-features")
    features = found.where("batch_id is not null and layer is not null")
    scope = deliveries.select("batch_id").distinct()
    out, typed = {}, {}
    for t in STAGED_TYPES:
        path = f"{out_dir}/{t.table}"
        typed[t.feature_type] = stored(staging.typed_rows(features, t.feature_type), "typed-features")
        sinks.replace_with_stored(staging.staged_rows(typed[t.feature_type], t.feature_type), path, scope)
        out[t.feature_type] = sinks.read_batches(spark, path)
    # A file that breaks off can do so in several of its parts.
    unread = _unread(found).select("batch_id", "path", "layer", "fid", "problem").distinct()
    problems = staging.staging_problems(features, typed).unionByName(unread, allowMissingColumns=True)
    # Files without a delivery have their problems in a part of their own.
    problems = problems.withColumn("batch_id", F.coalesce("batch_id", F.lit("")))
    sinks.replace_batches(problems, f"{out_dir}/staging_problems", scope.union(spark.createDataFrame([("",)], "batch_id string")))
    return out


def staged_features(staged: dict[str, DataFrame]) -> DataFrame:
    """All staged tables as one, with the columns that a delivery is first looked through by; geometry is a list of vertices."""
    columns = {"state": "smallint", "expl_id": "int", "streetname": "string", "postnumber": "int", "label_rotation": "double", "publish": "boolean", "builtdate": "timestamp_ntz"}
    frames = []
    for t in STAGED_TYPES:
        rows = staged[t.feature_type]
        catalog = F.col(t.catalog_col) if t.catalog_col else F.lit(None).cast("string")
        own = [(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()]
        vertices = F.when(F.col("the_geom").isNotNull(), F.array("the_geom")) if t.is_point else F.col("the_geom")
        frames.append(rows.select(F.lit(t.feature_type).alias("feature_type"), "batch_id", "id", catalog.alias("catalog_id"), *own, vertices.alias("the_geom")))
    return verdicts._union(frames)


def check_gpkg(
    spark: SparkSession, root: str, deliveries: DataFrame, network: dict[str, DataFrame], asset_catalog: DataFrame, value_domain: DataFrame, out_dir: str, radii: checks.Radii = checks.Radii()
) -> DataFrame:
    """Stage all GeoPackages below ``root`` and return one verdict per staged feature.

    Besides the staged tables, ``findings`` are written per feature type and delivery.
    """
    staged = stage_gpkg(spark, root, deliveries, out_dir)
    names = deliveries.select("batch_id").distinct()
    own = {ft: rows.join(names, "batch_id", "left_semi") for ft, rows in staged.items()}
    found = checks.staged_findings(own, network, asset_catalog, value_domain, radii=radii)
    types = F.explode(F.array(*[F.lit(t.feature_type) for t in STAGED_TYPES])).alias("feature_type")
    sinks.replace_batches(found, f"{out_dir}/findings", names.select(types, "batch_id"))
    findings = sinks.read_batches(spark, f"{out_dir}/findings").join(names, "batch_id", "left_semi")
    return verdicts.row_verdicts(verdicts.staged_keys(own), findings)


def read_drawings(spark: SparkSession, root: str, deliveries: DataFrame, out_dir: str, whole_bytes: int = dxf.WHOLE_BYTES) -> DataFrame:
    """Every entity of the drawings below ``root``, damaged ones with a ``problem`` in place of their ``rings``.

    Sound entities are written to ``entities`` and all problems to ``problems``, both per delivery.
    """
    found = dxf.read_entities(spark, root, deliveries, whole_bytes=whole_bytes)
    scope = deliveries.select("batch_id").distinct()
    sinks.replace_batches(found.where("problem is null and batch_id is not null").drop("problem"), f"{out_dir}/entities", scope)
    problems = _unread(found).select(F.coalesce("batch_id", F.lit("")).alias("batch_id"), "path", "id", "layer", "problem")
    sinks.replace_batches(problems, f"{out_dir}/problems", scope.union(spark.createDataFrame([("",)], "batch_id string")))
    return found.where("kind is not null and batch_id is not null")


def check_cad(spark: SparkSession, root: str, deliveries: DataFrame, net_node: DataFrame, asset_catalog: DataFrame, out_dir: str) -> DataFrame:
    """The check report of every delivery of drawings below ``root``; entities, problems, proposals and report are written per delivery."""
    checkpoint_root(spark)
    sound = dxf.shaped(read_drawings(spark, root, deliveries, out_dir).where("problem is null"))
    paths = drawings.write_check(sound, net_node, asset_catalog, out_dir)
    return sinks.read_batches(spark, paths["report"]).join(deliveries.select("batch_id").distinct(), "batch_id", "left_semi")
