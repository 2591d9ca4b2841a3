"""Checking and loading CAD drawing deliveries.

Every query function takes a Spark session and the folder holding the tables
and returns a DataFrame.  ``check_drawings`` and ``import_drawings`` are the
end-to-end jobs that also write their outputs per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.operators import cad
from hydrant.plans.context import Tables


def split_cad_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing entities routed by geometry kind, with vertex counts."""
    return cad.split_by_kind(Tables(spark, folder)["cad_entity"])


def flatten_cad_z(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing geometry with z dropped from every vertex."""
    return cad.flatten_z(Tables(spark, folder)["cad_entity"])


def cad_overlapping_points(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing points within 0.01 of an existing node of any state."""
    t = Tables(spark, folder)
    return cad.overlapping_points(t["cad_entity"], t["net_node"])


def cad_dangling_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing lines with a start or end that meets no drawing point of the delivery."""
    return cad.dangling_lines(Tables(spark, folder)["cad_entity"])


def cad_new_end_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed junction positions at uncovered loose ends."""
    t = Tables(spark, folder)
    return cad.new_end_nodes(t["cad_entity"], t["net_node"])


def cad_existing_end_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Existing nodes within 0.1 of the ends of dangling lines."""
    t = Tables(spark, folder)
    return cad.existing_end_nodes(t["cad_entity"], t["net_node"])


def cad_unknown_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing layers that name no node catalog (points) or arc catalog (lines)."""
    t = Tables(spark, folder)
    return cad.unknown_layers(t["cad_entity"], t["asset_catalog"])


def unknown_layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown layers per delivery and kind as one sorted list."""
    t = Tables(spark, folder)
    return cad.unknown_layer_summary(cad.unknown_layers(t["cad_entity"], t["asset_catalog"]))


def cad_node_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated points, new junctions and existing nodes at loose ends."""
    t = Tables(spark, folder)
    return cad.node_proposals(t["cad_entity"], t["net_node"])


def dedupe_cad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One drawing line per identical vertex list of a delivery."""
    return cad.dedupe_lines(Tables(spark, folder)["cad_entity"]).drop("line")


def check_cad_drawing(spark: SparkSession, folder: str) -> DataFrame:
    """The per-delivery drawing check report: six rule counts in report order."""
    t = Tables(spark, folder)
    return cad.check_report(t["cad_entity"], t["net_node"], t["asset_catalog"])


def ensure_junction_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The asset catalog with an active placeholder junction entry."""
    return cad.ensure_junction_catalog(Tables(spark, folder)["asset_catalog"])


def extend_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """The asset catalog extended by every unknown drawing layer."""
    t = Tables(spark, folder)
    return cad.extend_catalogs(t["cad_entity"], t["asset_catalog"])


def load_cad_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing points that overlap no existing node, as network nodes."""
    t = Tables(spark, folder)
    return cad.load_nodes(t["cad_entity"], t["net_node"], t["value_state_type"]).drop("source_id")


def load_junction_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder junctions at the proposed loose-end positions."""
    t = Tables(spark, folder)
    return cad.load_junctions(t["cad_entity"], t["net_node"], t["value_state_type"])


def load_cad_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drawing lines as network arcs."""
    t = Tables(spark, folder)
    return cad.load_arcs(t["cad_entity"], t["value_state_type"]).drop("source_id")


def import_cad_drawing(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature a drawing load creates: nodes, junctions and arcs."""
    t = Tables(spark, folder)
    out = cad.loaded_features(t["cad_entity"], t["net_node"], t["value_state_type"])
    return out.select(
        "batch_id",
        "kind",
        F.col("_sid").alias("source_id"),
        "catalog_id",
        "state",
        "state_type",
        "workcat_id",
        "builtdate",
        "x",
        "y",
        F.col("n_vertices").cast("int"),
    )


def check_drawings(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """The drawing check job over the drawing table, written per batch (see ``write_check``)."""
    t = Tables(spark, folder)
    return write_check(t["cad_entity"], t["net_node"], t["asset_catalog"], out_dir)


def write_check(entities: DataFrame, net_node: DataFrame, asset_catalog: DataFrame, out_dir: str) -> dict[str, str]:
    """Check drawing entities and write node proposals, report and proposal GeoJSON per batch.

    Catalogs are only read.  Each output replaces the partitions of the
    batches among ``entities``, so a rerun replaces earlier outputs.
    """
    from hydrant.functions.geometry import geojson_geometry
    from hydrant.sources import sinks

    scope = entities.select("batch_id").distinct()
    proposals = cad.node_proposals(entities, net_node).checkpoint()
    report = cad.check_report(entities, net_node, asset_catalog)
    props = F.to_json(F.struct("batch_id", "tag", "entity_id", "line_end", "node_id"), {"ignoreNullFields": "false"})
    geometry = geojson_geometry(F.array(F.struct("x", "y")), F.lit(True))
    geojson = proposals.select(
        "batch_id", F.concat(F.lit('{"type":"Feature","geometry":'), geometry, F.lit(',"properties":'), props, F.lit("}")).alias("geojson")
    )
    paths = {name: f"{out_dir}/{name}" for name in ("proposals", "report", "geojson")}
    sinks.replace_batches(proposals, paths["proposals"], scope)
    sinks.replace_batches(report, paths["report"], scope)
    sinks.write_geojson_by_batch(geojson, paths["geojson"], scope)
    return paths


def load_drawings_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that the drawings load one after another, each into the network as the earlier ones left it."""
    t = Tables(spark, folder)
    return cad.load_in_order(t["cad_entity"], t["net_node"], t["value_state_type"], t["asset_catalog"])


def import_drawings(
    spark: SparkSession, folder: str, out_dir: str, params: cad.LoadParams = cad.LoadParams(), topocontrol: bool = False, user: str | None = None
) -> dict[str, str]:
    """The drawing load job.

    Unknown layers are added to the catalog and the junction entry made
    active first; then nodes and junctions are written, then arcs, then the
    load report (features created per batch and kind, and the parameters used).  Node, junction and
    arc ids are deterministic, and each output replaces the partitions of
    the drawing's batches, so a rerun replaces the batch's loaded rows.
    Catalog additions are kept per batch too, and ``catalog`` holds those of all loads into ``out_dir``.
    With ``topocontrol`` the arcs are connected to the nearest live node
    within 0.5 (existing or just loaded) at each end.  ``user`` names whose default plan sector planned loads report.
    """
    from hydrant.sources import sinks

    t = Tables(spark, folder)
    entities = t["cad_entity"]
    scope = entities.select("batch_id").distinct()
    paths = {name: f"{out_dir}/{name}" for name in ("catalog_additions", "catalog", "nodes", "arcs", "report")}
    sinks.replace_batches(cad.catalog_additions(entities, t["asset_catalog"]), paths["catalog_additions"], scope)
    added = sinks.read_batches(spark, paths["catalog_additions"]).select(*cad.CATALOG_COLUMNS).distinct()
    cad.ensure_junction_catalog(t["asset_catalog"].select(*cad.CATALOG_COLUMNS).unionByName(added)).write.mode("overwrite").parquet(paths["catalog"])
    nodes = cad.with_project_types(cad.load_nodes(entities, t["net_node"], t["value_state_type"], params).drop("source_id"), params, "node")
    junctions = cad.load_junctions(entities, t["net_node"], t["value_state_type"], params).select(
        "node_id", "batch_id", "nodecat_id", "state", "state_type", "workcat_id", "builtdate", F.struct("x", "y").alias("the_geom")
    )
    junctions = cad.with_project_types(junctions, params, "node", junction=True)
    sinks.replace_batches(nodes.unionByName(junctions), paths["nodes"], scope)
    arcs = cad.with_project_types(cad.load_arcs(entities, t["value_state_type"], params).drop("source_id"), params, "arc")
    if topocontrol:
        from hydrant.operators import load

        loaded_nodes = sinks.read_batches(spark, paths["nodes"]).select("node_id", "state", "the_geom")
        nodes_now = t["net_node"].select("node_id", "state", "the_geom").unionByName(loaded_nodes)
        arcs = arcs.join(load.end_nodes(arcs, nodes_now, "arc_id"), "arc_id", "left")
    sinks.replace_batches(arcs, paths["arcs"], scope)
    loaded = sinks.read_batches(spark, paths["nodes"]).select("batch_id", F.when(F.col("nodecat_id") == cad.JUNCTION_CATALOG_ID, "junction").otherwise("node").alias("kind"))
    loaded = loaded.unionByName(sinks.read_batches(spark, paths["arcs"]).select("batch_id", F.lit("arc").alias("kind")))
    report = cad.load_report(entities, t["net_node"], t["value_state_type"], t["plan_psector"], params, user, loaded)
    sinks.replace_batches(report, paths["report"], scope)
    return paths
