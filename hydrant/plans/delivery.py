"""Loading whole deliveries in dependency order, and replacing what is in the network.

Nodes come first, because arcs connect to nodes; arcs and connecs next; links
last, because they run from connecs to arcs or other connecs.  Each step is
checked against the network and what the earlier steps loaded.

Loaded rows are kept apart from the network tables, partitioned by the
delivery that owns them, and joined to them when they are read.  A new load of
a delivery so replaces all that it had loaded, and only new rows are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.operators import checks, load, verdicts
from hydrant.operators.features import BY_NAME, STAGED_TYPES, select_batch
from hydrant.plans.context import Tables
from hydrant.session import checkpoint_root, fresh_folder, stored
from hydrant.sources import sinks

NETWORK_TYPES = ("NODE", "ARC", "CONNEC")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def staged_with_extensions(t: Tables) -> dict[str, DataFrame]:
    """The staged tables with the network extensions; the links of these are delivered in the rows of their connecs."""
    connecs = t["extension_connec"]
    names = {f"link_{name}": name for name in ("id", "state", "expl_id", "the_geom")}
    links = connecs.where(F.coalesce(*[F.col(c).cast("string") for c in names]).isNotNull())
    extensions = {
        "NODE": t["extension_node"],
        "ARC": t["extension_arc"],
        "CONNEC": connecs.drop(*names),
        "LINK": links.select("batch_id", *[F.col(c).alias(name) for c, name in names.items()]),
    }
    return {ft: t.staged[ft].unionByName(rows) for ft, rows in extensions.items()}


def load_deliveries(
    staged: dict[str, DataFrame], network: dict[str, DataFrame], catalog: DataFrame, domains: DataFrame, apart: bool = True, topocontrol: bool = False
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load nodes, arcs, connecs and links in order; returns the loaded rows by feature type, and the load report.

    With ``apart`` each delivery meets the network and its own features only, as
    if it were the only one; otherwise all loaded features join the network
    before the next step.  The report has one row per feature type and batch:
    what the gate counted, its decision and ``n_loaded``.
    """
    net, loaded, reports = dict(network), {}, []
    for t in STAGED_TYPES:
        ft = t.feature_type
        if ft not in staged:
            continue
        own = loaded if apart and loaded else None
        one = {ft: staged[ft]}
        checked, links = checks.checked_rows(staged[ft], t), None
        if ft == "LINK":  # read by the checks and by the load
            starts, exits = checks.link_matches(staged[ft], net, checked.features, own)
            links = stored(starts, "link-starts"), stored(exits, "link-exits")
        found = checks.staged_findings(one, net, catalog, domains, {ft: checked}, delivered=own, links=links)
        gate = stored(verdicts.quality_gate(verdicts.row_verdicts(verdicts.staged_keys(one), found)), "gate")
        if ft == "NODE":
            rows = load.load_nodes(staged[ft], gate, topocontrol)
        elif ft == "ARC":
            rows = load.load_arcs(staged[ft], gate, net["net_node"], topocontrol, own["NODE"] if own else None)
        elif ft == "CONNEC":
            rows = load.load_connecs(staged[ft], gate, topocontrol)
        else:
            rows = load.load_links(staged[ft], gate, *links)
        loaded[ft] = stored(rows, f"loaded-{ft.lower()}")
        if not apart and t.network_table:
            net[t.network_table] = net[t.network_table].unionByName(_as_network(loaded[ft], net[t.network_table]))
        counts = loaded[ft].groupBy("batch_id").agg(F.count("*").alias("n_loaded"))
        reports.append(gate.join(counts, "batch_id", "left").fillna(0, ["n_loaded"]))
    return loaded, _union(reports)


def _as_network(loaded: DataFrame, table: DataFrame) -> DataFrame:
    """Loaded rows with the columns of a network table."""
    return loaded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema])


def _feature_rows(ft: str, rows: DataFrame, *more: Column) -> DataFrame:
    """Rows of a network or loaded table in the columns that all feature types share."""
    t = BY_NAME[ft]
    vertices = F.when(F.col("the_geom").isNotNull(), F.array("the_geom")) if t.is_point else F.col("the_geom")
    batch = F.col("batch_id") if "batch_id" in rows.columns else F.lit(None).cast("string").alias("batch_id")
    catalog = F.col(t.catalog_col) if t.catalog_col else F.lit(None).cast("string")
    ends = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("node_1", "node_2")]
    key = F.col(t.network_id or "link_id").alias("feature_id")
    return rows.select(F.lit(ft).alias("feature_type"), key, batch, catalog.alias("catalog_id"), "state", "expl_id", vertices.alias("the_geom"), *ends, *more)


# --- loading deliveries -----------------------------------------------------


def import_full_delivery(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Every feature that the staged deliveries, or a single one, load into the network, each delivery by itself."""
    checkpoint_root(spark)
    t = Tables(spark, folder)
    staged = t.staged if batch_id is None else {ft: select_batch(rows, batch_id) for ft, rows in t.staged.items()}
    loaded, _report = load_deliveries(staged, t.network, t["asset_catalog"], t["value_domain"])
    return _union([_feature_rows(ft, rows) for ft, rows in loaded.items()])


def delivery_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and feature type, network extensions included: gate counts, decision and rows loaded."""
    checkpoint_root(spark)
    t = Tables(spark, folder)
    _loaded, report = load_deliveries(staged_with_extensions(t), t.network, t["asset_catalog"], t["value_domain"])
    return report.select("feature_type", "batch_id", "n_features", "n_critical", "n_warning", "passed", "n_loaded")


def served_connecs(loaded: dict[str, DataFrame], net_connec: DataFrame) -> DataFrame:
    """Each loaded connec with the arc that its link leads to, directly or through other connecs, and the number of links on the way.

    The arc of a connec that was in the network before is the stored one.
    """
    links = loaded["LINK"].where("feature_id is not null").groupBy("feature_id").agg(F.min(F.struct("link_id", "exit_type", "exit_id")).alias("link"))
    own = loaded["CONNEC"].select("connec_id").join(links, F.col("connec_id") == F.col("feature_id")).select("connec_id", "link.exit_type", "link.exit_id")
    before = net_connec.where("arc_id is not null").select("connec_id", F.lit("ARC").alias("exit_type"), F.col("arc_id").alias("exit_id"))
    reached = own.where("exit_type = 'CONNEC'").select(F.col("exit_id").alias("connec_id"))
    served = load.propagate_service_arc(own.unionByName(before.join(reached, "connec_id", "left_semi")))
    return loaded["CONNEC"].drop("arc_id").join(served, "connec_id", "left")


def connect_delivered_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every connec of the deliveries that load, network extensions included, with the arc that serves it."""
    checkpoint_root(spark)
    t = Tables(spark, folder)
    loaded, _report = load_deliveries(staged_with_extensions(t), t.network, t["asset_catalog"], t["value_domain"])
    return served_connecs(loaded, t["net_connec"]).select("connec_id", "batch_id", "customer_code", "arc_id", "hops")


def write_deliveries(spark: SparkSession, folder: str, network_dir: str, batch_id: str | None = None) -> dict[str, str]:
    """Load the staged deliveries, or a single one, and write their rows, connected to their arcs, with the load report.

    Each delivery replaces all that it had loaded before; one that is refused keeps nothing.
    """
    checkpoint_root(spark)
    t = Tables(spark, folder)
    staged = t.staged if batch_id is None else {ft: select_batch(rows, batch_id) for ft, rows in t.staged.items()}
    loaded, report = load_deliveries(staged, t.network, t["asset_catalog"], t["value_domain"])
    loaded["CONNEC"] = served_connecs(loaded, t["net_connec"]).drop("hops")
    scope = verdicts.staged_batches(staged).select("batch_id").distinct()
    paths = {ft: owned_path(network_dir, ft) for ft in loaded}
    for ft, rows in loaded.items():
        sinks.replace_batches(rows, paths[ft], scope)
    paths["report"] = f"{network_dir}/load_report"
    sinks.replace_batches(report, paths["report"], verdicts.staged_batches(staged))
    return paths


# --- redeliveries -----------------------------------------------------------


def owned_path(network_dir: str, ft: str) -> str:
    """Where the rows of a feature type that deliveries own are kept."""
    return f"{network_dir}/loaded_{ft.lower()}"


def deliver(spark: SparkSession, staged: dict[str, DataFrame], network: dict[str, DataFrame], catalog: DataFrame, domains: DataFrame, network_dir: str, delivery: int) -> None:
    """Load each staged type by itself; an accepted delivery replaces everything that its batch owned of that type.

    Refused and empty deliveries change nothing.  ``delivery`` is written with
    the rows, so that one can tell with which they came.
    """
    for ft, rows in staged.items():
        one = {ft: rows}
        found = checks.staged_findings(one, network, catalog, domains)
        gate = stored(verdicts.quality_gate(verdicts.row_verdicts(verdicts.staged_keys(one), found)), "gate")
        loaded = load.loaded_rows(BY_NAME[ft], rows, gate).withColumn("delivery", F.lit(delivery))
        sinks.replace_batches(loaded, owned_path(network_dir, ft), load.passing_batches(gate, ft, topocontrol=False))


def owned_and_network(spark: SparkSession, network: dict[str, DataFrame], network_dir: str) -> DataFrame:
    """All features of the network tables and those that deliveries own, with the delivery they came with."""
    frames = []
    for ft in NETWORK_TYPES:
        none = F.lit(None).cast("int").alias("delivery")
        frames += [_feature_rows(ft, network[BY_NAME[ft].network_table], none), _feature_rows(ft, sinks.read_batches(spark, owned_path(network_dir, ft)), F.col("delivery"))]
    return _union(frames)


# --- delete and re-import ---------------------------------------------------


def _reimported(t: Tables, expl_id: int) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The network tables without an exploitation, and the rows that its redelivered staged features load in its place."""
    reduced = {name: load.delete_exploitation(rows, expl_id) for name, rows in t.network.items()}
    redelivery = {ft: t.staged[ft].where(F.col("expl_id") == expl_id) for ft in NETWORK_TYPES}
    loaded, _report = load_deliveries(redelivery, reduced, t["asset_catalog"], t["value_domain"], apart=False)
    return reduced, loaded


def delete_and_reimport(spark: SparkSession, folder: str, expl_id: int = 3, network_dir: str | None = None) -> DataFrame:
    """The network after one exploitation is deleted and its redelivered staged features are loaded, one row per feature.

    The resulting tables are written to ``network_dir``, or to a new folder; those of ``folder`` stay as they are, so a
    stopped run is simply repeated.
    """
    checkpoint_root(spark)
    t = Tables(spark, folder)
    network_dir = network_dir or fresh_folder(spark, "network")
    reduced, loaded = _reimported(t, expl_id)
    frames = []
    for ft in NETWORK_TYPES:
        rows = _feature_rows(ft, reduced[BY_NAME[ft].network_table]).unionByName(_feature_rows(ft, loaded[ft]))
        path = f"{network_dir}/{ft.lower()}"
        rows.write.mode("overwrite").parquet(path)
        frames.append(spark.read.schema(rows.schema).parquet(path))
    return _union(frames)


def exploitation_reimport_counts(spark: SparkSession, folder: str, expl_id: int = 3) -> DataFrame:
    """Per feature type: network rows before, deleted with an exploitation, left then, and after its re-import."""
    checkpoint_root(spark)
    t = Tables(spark, folder)
    _reduced, loaded = _reimported(t, expl_id)
    frames = []
    for ft in NETWORK_TYPES:
        gone = F.count_if(F.col("expl_id") == expl_id)
        before = t.network[BY_NAME[ft].network_table].agg(F.count("*").alias("n_before"), gone.alias("n_deleted"))
        added = loaded[ft].agg(F.count("*")).scalar()
        left = F.col("n_before") - F.col("n_deleted")
        frames.append(before.select(F.lit(ft).alias("feature_type"), "n_before", "n_deleted", left.alias("n_after_delete"), (left + added).alias("n_after_import")))
    return _union(frames)
