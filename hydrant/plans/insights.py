"""Reports that help to decide on a delivery: radii, redrawn pipes, misspelt values, chains, islands and planned loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant.functions.geometry import distance
from hydrant.operators import cad, checks, load, spatial, verdicts
from hydrant.operators.components import components
from hydrant.operators.features import BY_NAME, live
from hydrant.plans.context import Tables
from hydrant.session import stored

#: Candidate search distances in millimetres.
CANDIDATE_RADII_MM = (20, 100, 250, 1000)

#: The planned drawing load: its state type and the user who runs it.
PLANNED_STATE_TYPE, PLANNING_USER = 4, "gis_team"


def _flagged(staged: DataFrame, nearest: DataFrame, rule: str, radii_mm: tuple[int, ...], within: bool) -> DataFrame:
    """Features of each batch that a rule flags at each radius; ``nearest`` has each feature's distance ``dist`` or null."""

    def hit(mm: int) -> Column:
        inside = F.coalesce(F.col("dist") <= mm / 1000, F.lit(False))
        return inside if within else ~inside

    counts = nearest.groupBy("batch_id").agg(*[F.count_if(hit(mm)).alias(f"r{mm}") for mm in radii_mm])
    all_batches = staged.select("batch_id").distinct().join(counts, "batch_id", "left")
    rows = F.array(*[F.struct(F.lit(mm).alias("radius_mm"), F.coalesce(f"r{mm}", F.lit(0)).cast("long").alias("n_features")) for mm in radii_mm])
    return all_batches.select("batch_id", F.lit(rule).alias("rule"), F.inline(rows))


def _point_distances(feats: DataFrame, network: DataFrame, r: float) -> tuple[DataFrame, DataFrame]:
    """Each point feature's distance to the nearest other feature of its batch, and to the nearest live network point."""
    pts = feats.select("batch_id", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y")).filter("x is not null and y is not null")
    places = pts.groupBy("batch_id", "x", "y").agg(F.count("*").alias("n"))
    others = places.select("batch_id", F.col("x").alias("ox"), F.col("y").alias("oy"))
    pairs = spatial.pairs_within(places, others, r, on=["batch_id"])
    apart = pairs.groupBy("batch_id", "x", "y").agg(F.min(F.when((F.col("x") != F.col("ox")) | (F.col("y") != F.col("oy")) | (F.col("n") > 1), F.col("dist"))).alias("dist"))
    points = live(network).select(F.col("the_geom.x").alias("ox"), F.col("the_geom.y").alias("oy")).distinct()
    near = spatial.pairs_within(pts.select("x", "y").distinct(), points, r).groupBy("x", "y").agg(F.min("dist").alias("dist"))
    return pts.join(apart, ["batch_id", "x", "y"], "left"), pts.join(near, ["x", "y"], "left")


def flagged_by_radius(spark: SparkSession, folder: str, radii_mm: tuple[int, ...] = CANDIDATE_RADII_MM) -> DataFrame:
    """How many features of each delivery the distance rules flag at each candidate radius.

    Each distance is searched once, within the largest radius.
    """
    t, r = Tables(spark, folder), max(radii_mm) / 1000
    out = []
    for ft, name in (("NODE", "node"), ("CONNEC", "connec")):
        staged = t.staged[ft]
        near_staged, near_network = _point_distances(t.stored_rows(ft).features, t[BY_NAME[ft].network_table], r)
        out.append(_flagged(staged, near_staged, f"{name}_near_staged", radii_mm, True))
        out.append(_flagged(staged, near_network, f"{name}_near_network", radii_mm, True))
    ends = checks._end_rows(t.stored_rows("ARC").features)
    nodes = live(t["net_node"]).select("node_id", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    found = ends.join(checks.nearest_point_id(ends, nodes, "node_id", r), ["x", "y"], "left")
    for end in ("start", "end"):
        out.append(_flagged(t["stage_arc"], found.filter(F.col("line_end") == end), f"arc_{end}_unmatched", radii_mm, False))
    return reduce(DataFrame.unionByName, out).select("batch_id", "rule", "radius_mm", "n_features")


def link_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per link delivery: connecs that reach their arc directly, through other connecs or not at all, and the longest chain."""
    t = Tables(spark, folder)
    starts = checks.link_start_check(t["stage_link"], t["net_connec"])
    exits = checks.link_end_check(t["stage_link"], t["net_arc"], t["net_connec"])
    parents = stored(load.link_parents(starts, exits, t["net_connec"]), "link-parents")
    chains = parents.select("connec_id", "batch_id").join(load.propagate_service_arc(parents).select("connec_id", "hops"), "connec_id")
    counts = chains.groupBy("batch_id").agg(
        F.count("*").alias("n_connecs"),
        F.count_if(F.col("hops") == 1).alias("n_direct"),
        F.count_if(F.col("hops") > 1).alias("n_chained"),
        F.count_if(F.col("hops").isNull()).alias("n_unresolved"),
        F.max("hops").alias("max_hops"),
    )
    return t["stage_link"].select("batch_id").distinct().join(counts, "batch_id", "left").fillna(0, ["n_connecs", "n_direct", "n_chained", "n_unresolved"])


def redrawn_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Staged arcs between the same two nodes as a live existing arc, in either direction."""
    t = Tables(spark, folder)

    def between(arcs: DataFrame, key: Column) -> DataFrame:
        found = load.end_nodes(arcs.withColumn("key", key), t["net_node"], "key").filter("node_1 != node_2")
        return found.select("key.*", "node_1", F.least("node_1", "node_2").alias("low"), F.greatest("node_1", "node_2").alias("high"))

    staged = between(t.features["ARC"], F.struct("batch_id", "id", F.col("arccat_id").alias("staged_catalog")))
    existing = between(live(t["net_arc"]), F.struct("arc_id", "arccat_id")).withColumnRenamed("node_1", "from_node")
    same = staged.join(existing, ["low", "high"])
    return same.select("batch_id", "id", "arc_id", (F.col("node_1") != F.col("from_node")).alias("is_reversed"), (F.col("staged_catalog") == F.col("arccat_id")).alias("same_catalog"))


def _spelling(value: str) -> Column:
    """A value without spaces, ``-`` and ``_`` and with A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.col(value), upper + " -_", upper.lower())


def suggest_value_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every rejected catalog id or coded text: how often it occurs and the known value that it most likely misspells."""
    t = Tables(spark, folder)
    rejected, known = [], []
    for ft in ("NODE", "ARC", "CONNEC"):
        feats, column = t.features[ft], F.lit(BY_NAME[ft].catalog_col).alias("column_name")
        unknown = checks.catalog_check(feats, t["asset_catalog"], BY_NAME[ft])
        rejected.append(unknown.select("feature_type", column, F.col("catalog_id").alias("value"), "batch_id"))
        known.append(t["asset_catalog"].filter(F.col("feature_type") == ft).select("feature_type", column, F.col("id").alias("known")))
        texts = [c for c in checks.DOMAIN_COLUMNS if c in feats.columns and isinstance(feats.schema[c].dataType, T.StringType)]
        coded = checks.domain_failures(checks.coded_values(feats, ft), t["value_domain"])
        rejected.append(coded.filter(F.col("column_name").isin(texts)).select("feature_type", "column_name", "value", "batch_id"))
    known.append(t["value_domain"].select("feature_type", "column_name", F.col("value").alias("known")))
    per_batch = reduce(DataFrame.unionByName, rejected).filter("value is not null").groupBy("feature_type", "column_name", "value", "batch_id").agg(F.count("*").alias("n"))
    values = per_batch.groupBy("feature_type", "column_name", "value").agg(F.sum("n").alias("n_features"), F.count("*").alias("n_batches"))
    spellings = reduce(DataFrame.unionByName, known).distinct().withColumn("spelling", _spelling("known")).filter("spelling != ''")
    candidates = spellings.groupBy("feature_type", "column_name", "spelling").agg(F.count("*").alias("n_candidates"), F.min("known").alias("suggestion"))
    found = values.withColumn("spelling", _spelling("value")).join(candidates, ["feature_type", "column_name", "spelling"], "left")
    return found.select("feature_type", "column_name", "value", "n_features", "n_batches", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"), "suggestion")


def network_islands(spark: SparkSession, folder: str) -> DataFrame:
    """The connected parts of the live network with their nodes, arcs, pipe length and connecs."""
    t = Tables(spark, folder)
    nodes = live(t["net_node"]).select("node_id")
    arcs = live(t["net_arc"]).select("arc_id", "node_1", "node_2", "the_geom")
    for end in ("node_1", "node_2"):
        arcs = arcs.join(nodes.select(F.col("node_id").alias(end)), end, "left_semi")
    roots = components(arcs.select(F.col("node_1").alias("a"), F.col("node_2").alias("b"))).withColumnRenamed("node", "node_id")
    placed = nodes.join(roots, "node_id", "left").select("node_id", F.coalesce("root", "node_id").alias("island_id"))
    start, end = F.col("the_geom"), F.slice("the_geom", 2, F.greatest(F.size("the_geom"), F.lit(1)))
    steps = F.zip_with(start, end, lambda a, b: F.coalesce(distance(a["x"], a["y"], b["x"], b["y"]), F.lit(0.0)))
    length = F.coalesce(F.aggregate(steps, F.lit(0.0), lambda total, step: total + step), F.lit(0.0))
    connecs = live(t["net_connec"]).groupBy("arc_id").agg(F.count("*").alias("connecs"))
    lines = arcs.select("arc_id", F.col("node_1").alias("node_id"), length.alias("length")).join(connecs, "arc_id", "left").join(placed, "node_id")
    by_island = lines.groupBy("island_id").agg(F.count("*").alias("n_arcs"), F.sum("length").alias("length"), F.sum("connecs").alias("n_connecs"))
    sizes = placed.groupBy("island_id").agg(F.count("*").alias("n_nodes"))
    return sizes.join(by_island, "island_id", "left").fillna(0, ["n_arcs", "length", "n_connecs"])


def drawing_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a planned drawing load would insert for each delivery and kind of feature, and with which parameters."""
    t = Tables(spark, folder)
    params = cad.LoadParams(state_type=PLANNED_STATE_TYPE)
    return cad.load_report(t["cad_entity"], t["net_node"], t["value_state_type"], t["plan_psector"], params, PLANNING_USER)


def topocontrol_gate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes, then arcs, of all deliveries that have no warning, each delivery connected to the network and its own nodes."""
    t = Tables(spark, folder)
    nodes = t["stage_node"].unionByName(t["extension_node"])
    arcs = t["stage_arc"].unionByName(t["extension_arc"])
    return load_with_topocontrol(nodes, arcs, t["net_node"], t["asset_catalog"], t["value_domain"])


def load_with_topocontrol(nodes: DataFrame, arcs: DataFrame, net_node: DataFrame, catalog: DataFrame, domains: DataFrame) -> DataFrame:
    """Loaded features of staged ``nodes`` and ``arcs`` with topology control on.

    A delivery's arcs are checked after its nodes are loaded; these count as
    live nodes for the same delivery only.
    """

    def gate(ft: str, staged: DataFrame, delivered: dict[str, DataFrame] | None = None) -> DataFrame:
        found = checks.staged_findings({ft: staged}, {"net_node": net_node}, catalog, domains, delivered=delivered)
        return stored(verdicts.quality_gate(verdicts.row_verdicts(verdicts.staged_keys({ft: staged}), found)), "gate")

    own = stored(load.load_nodes(nodes, gate("NODE", nodes), topocontrol=True), "loaded-nodes")
    lines = load.load_arcs(arcs, gate("ARC", arcs, {"NODE": own}), net_node, topocontrol=True, delivered=own)

    def loaded(ft: str, rows: DataFrame, vertices: Column, ends: tuple[Column, Column]) -> DataFrame:
        kind = BY_NAME[ft]
        return rows.select(
            F.lit(ft).alias("feature_type"),
            "batch_id",
            F.col(kind.network_id).alias("feature_id"),
            F.col(kind.catalog_col).alias("catalog_id"),
            "state",
            "state_type",
            "expl_id",
            vertices.alias("the_geom"),
            ends[0].alias("node_1"),
            ends[1].alias("node_2"),
        )

    none = F.lit(None).cast("string")
    point = F.when(F.col("the_geom").isNotNull(), F.array("the_geom"))
    return loaded("NODE", own, point, (none, none)).unionByName(loaded("ARC", lines, F.col("the_geom"), (F.col("node_1"), F.col("node_2"))))
