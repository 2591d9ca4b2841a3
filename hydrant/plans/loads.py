"""Loading staged deliveries that pass the quality gate, and network maintenance.

Query functions take a Spark session and the folder of tables and return a
DataFrame.  ``import_batches`` is the end-to-end load job that writes the
loaded rows and the load report per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.operators import checks, load, verdicts
from hydrant.operators.features import BY_NAME, select_batch
from hydrant.plans.context import Tables
from hydrant.session import checkpoint_root, stored

# The exploitation removed by the delete-and-reimport example.
DEFAULT_EXPL_ID = 3


def _gate(t: Tables, ft: str, batch_id: str | None = None, radii: checks.Radii = checks.Radii()) -> DataFrame:
    staged = {ft: t.staged[ft] if batch_id is None else select_batch(t.staged[ft], batch_id)}
    found = checks.staged_findings(staged, t.network, t["asset_catalog"], t["value_domain"], radii=radii)
    return verdicts.quality_gate(verdicts.row_verdicts(verdicts.staged_keys(staged), found))


def import_node_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged nodes of batches that pass the gate (topology control off), as network rows."""
    t = Tables(spark, folder)
    return load.load_nodes(t["stage_node"], stored(_gate(t, "NODE"), "gate"))


def import_arc_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged arcs of passing batches, with end nodes from the live network within 0.5."""
    t = Tables(spark, folder)
    return load.load_arcs(t["stage_arc"], stored(_gate(t, "ARC"), "gate"), t["net_node"])


def import_connec_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged connecs of batches that pass the gate (topology control off), without a service arc until links give one."""
    t = Tables(spark, folder)
    return load.load_connecs(t["stage_connec"], stored(_gate(t, "CONNEC"), "gate"))


def import_link_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged links of batches whose every link starts at a live connec and reaches an arc or connec."""
    t = Tables(spark, folder)
    starts = checks.link_start_check(t["stage_link"], t["net_connec"])
    exits = checks.link_end_check(t["stage_link"], t["net_arc"], t["net_connec"])
    return load.load_links(t["stage_link"], _gate(t, "LINK"), starts, exits)


def unconnected_arc_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded arc batch: arcs loaded without a start or end node."""
    return load.unconnected_arc_count(import_arc_batch(spark, folder))


def merge_loaded_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The node table after upserting the loaded staged nodes."""
    t = Tables(spark, folder)
    return load.merge_nodes(t["net_node"], import_node_batch(spark, folder))


def assign_arc_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each network arc's end nodes recomputed from the live nodes within 0.5."""
    t = Tables(spark, folder)
    return load.assign_arc_nodes(t["net_arc"], t["net_node"])


def network_arc_endpoint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Live network arcs with a start or end that no live node covers within 0.5."""
    t = Tables(spark, folder)
    return load.network_arc_endpoint_check(t["net_arc"], t["net_node"])


def live_network_features(spark: SparkSession, folder: str) -> DataFrame:
    """The live features of the network (state 1 or 2)."""
    return load.live_features(Tables(spark, folder).network)


def delete_features(spark: SparkSession, folder: str, expl_id: int = DEFAULT_EXPL_ID) -> DataFrame:
    """The network features that remain after removing one exploitation."""
    return load.remaining_features(Tables(spark, folder).network, expl_id)


def propagate_service_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The serving arc of each connec that starts a staged link, following connec chains."""
    checkpoint_root(spark)
    t = Tables(spark, folder)
    starts = checks.link_start_check(t["stage_link"], t["net_connec"])
    exits = checks.link_end_check(t["stage_link"], t["net_arc"], t["net_connec"])
    parents = load.link_parents(starts, exits, t["net_connec"])
    return load.propagate_service_arc(parents)


def import_batches(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    feature_type: str,
    topocontrol: bool = False,
    project_type: str = "WS",
    batch_id: str | None = None,
    radii: checks.Radii = checks.Radii(),
) -> dict[str, str]:
    """The load job for one feature type: gate, load passing batches, write rows and report per batch.

    A failed batch loads nothing; its earlier loaded rows are cleared.  The
    report gives, per batch, the gate counts, the decision and the rows
    inserted; for arcs loaded without topology control it also counts arcs
    lacking an end node (``n_unconnected``), at level 3, critical, when any exist
    (``unconnected_level``).  ``batch_id`` loads one delivery alone.
    """
    from hydrant.sources import sinks

    load.require_supply_project(project_type)
    checkpoint_root(spark)
    t = Tables(spark, folder)
    gate = _gate(t, feature_type, batch_id, radii).checkpoint()
    staged = t.staged[feature_type]
    if feature_type == "NODE":
        rows = load.load_nodes(staged, gate, topocontrol)
    elif feature_type == "ARC":
        rows = load.load_arcs(staged, gate, t["net_node"], topocontrol)
    elif feature_type == "CONNEC":
        rows = load.load_connecs(staged, gate, topocontrol)
    elif feature_type == "LINK":
        starts = checks.link_start_check(staged, t["net_connec"])
        exits = checks.link_end_check(staged, t["net_arc"], t["net_connec"])
        rows = load.load_links(staged, gate, starts, exits)
    else:
        raise ValueError(f"unknown feature type {feature_type!r}")
    scope = gate.select("batch_id")
    paths = {"rows": f"{out_dir}/{BY_NAME[feature_type].table}", "report": f"{out_dir}/load_report_{feature_type.lower()}"}
    sinks.replace_batches(rows, paths["rows"], scope)
    written = sinks.read_batches(spark, paths["rows"])
    inserted = written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_inserted"))
    report = gate.join(inserted, "batch_id", "left").withColumn("n_inserted", F.coalesce("n_inserted", F.lit(0)))
    if feature_type == "ARC" and not topocontrol:
        report = report.join(load.unconnected_arc_count(written).select("batch_id", "n_unconnected", F.col("level").alias("unconnected_level")), "batch_id", "left")
    sinks.replace_batches(report, paths["report"], scope)
    return paths


def write_network(spark: SparkSession, folder: str, network_dir: str, loaded_dir: str | None = None, delete_expl_id: int | None = None) -> dict[str, str]:
    """Write the network tables anew, without one exploitation and with the rows that ``import_batches`` has loaded.

    The tables of ``folder`` are read and stay as they are; ``network_dir`` gets
    the new ones under the same names, so a stopped run is simply repeated.
    What a delivery has loaded replaces everything that it had in the tables before, so merging it twice changes
    nothing and features that a redelivery lacks are gone.  Feature types that were not loaded keep their rows.
    """
    from pyspark.errors import AnalysisException

    from hydrant.sources import sinks
    from hydrant.sources.tables import table_path

    t = Tables(spark, folder)
    paths = {}
    for ft in ("NODE", "ARC", "CONNEC"):
        kind = BY_NAME[ft]
        table = t[kind.network_table]
        if delete_expl_id is not None:
            table = load.delete_exploitation(table, delete_expl_id)
        if loaded_dir is not None:
            try:
                rows = sinks.read_batches(spark, f"{loaded_dir}/{kind.table}")
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
            else:
                owned = load.without_batches(table, sinks.written_batches(spark, f"{loaded_dir}/{kind.table}"), kind.network_id)
                table = load.merge_features(owned, rows, kind.network_id)
        paths[kind.network_table] = table_path(network_dir, kind.network_table)
        table.write.mode("overwrite").parquet(paths[kind.network_table])
    return paths
