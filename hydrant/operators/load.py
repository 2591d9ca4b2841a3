"""Loading checked deliveries into the network tables.

Loads never write the tables they read.  They return DataFrames; the jobs in
``hydrant.plans`` write them per batch.  Network ids of loaded features are
deterministic (``batch_id:id``), so loading the same batches again produces
the same rows and a rerun replaces rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.functions.geometry import first_vertex, last_vertex
from hydrant.operators import checks, spatial
from hydrant.operators.features import ARC, CONNEC, NODE, StagedType, distinct_by_key, live

# Radius within which an arc end connects to a node.
R_ARC_NODE = 0.5


def truncate_to_second(ts) -> Column:
    """A timestamp without zone cut to the whole second (null stays null)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def passing_batches(gate: DataFrame, feature_type: str, topocontrol: bool) -> DataFrame:
    """``batch_id`` of the batches of one type that the gate lets through."""
    flag = "passed_topocontrol" if topocontrol else "passed"
    return gate.filter((F.col("feature_type") == feature_type) & F.col(flag)).select("batch_id")


PROJECT_TYPES = ("WS", "UD")


def require_supply_project(project_type: str) -> None:
    """Typed-feature loads are defined for water supply (WS) projects only; drainage (UD) loads are refused."""
    if project_type not in PROJECT_TYPES:
        raise ValueError(f"unknown project type {project_type!r}; expected one of {PROJECT_TYPES}")
    if project_type != "WS":
        raise NotImplementedError("loading typed features is defined for water supply (WS) projects only")


def loaded_rows(t: StagedType, staged: DataFrame, gate: DataFrame, topocontrol: bool = False) -> DataFrame:
    """Distinct staged rows of passing batches, as network rows.

    The network id is ``batch_id:id``, the staged ``id`` is dropped and
    timestamps are cut to the second.  In a passing batch every id is unique,
    since null or repeated ids fail the gate.
    """
    rows = distinct_by_key(staged.join(passing_batches(gate, t.feature_type, topocontrol), "batch_id", "left_semi"))
    cols = []
    for f in staged.schema.fields:
        if f.name == "id":
            continue
        if f.dataType.simpleString() == "timestamp_ntz":
            cols.append(truncate_to_second(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    key = F.concat_ws(":", "batch_id", "id").alias(t.network_id or "link_id")
    return rows.select(key, *cols)


def end_nodes(
    arcs: DataFrame, nodes: DataFrame, key: str, geom: str = "the_geom", r: float = R_ARC_NODE, delivered: DataFrame | None = None
) -> DataFrame:
    """``key, node_1, node_2``: the live node nearest to each arc's first and last vertex within ``r``.

    Ties go to the lowest node id; no node in range, or an empty geometry,
    gives null.  Arc ends are matched as distinct coordinates.  ``delivered``
    are nodes that count for the arcs of their own ``batch_id`` only.
    """
    first, last = first_vertex(geom), last_vertex(geom)
    ends = arcs.select(key, first["x"].alias("sx"), first["y"].alias("sy"), last["x"].alias("ex"), last["y"].alias("ey"))
    coords = ends.select(F.col("sx").alias("x"), F.col("sy").alias("y")).unionByName(ends.select(F.col("ex").alias("x"), F.col("ey").alias("y")))
    live_nodes = live(nodes).select("node_id", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    best = checks.nearest_point_id(coords, live_nodes, "node_id", r)
    by = []
    if delivered is not None:
        by = ["batch_id"]
        ends = spatial.join_features(ends, arcs.select(key, "batch_id"), [key])
        best = _nearest_of_both(ends, best, delivered, r)
    at_start = best.select(*by, F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("node_id").alias("node_1"))
    at_end = best.select(*by, F.col("x").alias("ex"), F.col("y").alias("ey"), F.col("node_id").alias("node_2"))
    started = spatial.join_features(ends, at_start, [*by, "sx", "sy"], "left")
    return spatial.join_features(started, at_end, [*by, "ex", "ey"], "left").select(key, "node_1", "node_2")


def _nearest_of_both(ends: DataFrame, best: DataFrame, delivered: DataFrame, r: float) -> DataFrame:
    """Per batch and coordinate of its arc ends: the nearest of the network's nodes (``best``) and the batch's own."""
    coords = ends.select("batch_id", F.inline(F.array(F.struct(F.col("sx").alias("x"), F.col("sy").alias("y")), F.struct(F.col("ex").alias("x"), F.col("ey").alias("y")))))
    coords = coords.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    own = live(delivered).groupBy("batch_id", F.col("the_geom.x").alias("ox"), F.col("the_geom.y").alias("oy")).agg(F.min("node_id").alias("node_id"))
    own_best = spatial.nearest_within(coords, own, r, ["x", "y"], "node_id", on=["batch_id"])
    both = spatial.join_features(coords, best.select("x", "y", "node_id", "dist"), ["x", "y"]).unionByName(own_best)
    nearest = both.groupBy("batch_id", "x", "y").agg(F.min(F.struct("dist", "node_id")).alias("_n"))
    return nearest.select("batch_id", "x", "y", F.col("_n.node_id").alias("node_id"))


def assign_arc_nodes(net_arc: DataFrame, net_node: DataFrame, r: float = R_ARC_NODE) -> DataFrame:
    """Recomputed ``node_1, node_2`` of every network arc and whether they equal the stored ones."""
    found = end_nodes(net_arc, net_node, "arc_id", r=r)
    stored = net_arc.select("arc_id", F.col("node_1").alias("_s1"), F.col("node_2").alias("_s2"))
    out = found.join(stored, "arc_id")
    same = F.col("node_1").eqNullSafe(F.col("_s1")) & F.col("node_2").eqNullSafe(F.col("_s2"))
    return out.select("arc_id", "node_1", "node_2", same.alias("stored_match"))


def network_arc_endpoint_check(net_arc: DataFrame, net_node: DataFrame, r: float = R_ARC_NODE) -> DataFrame:
    """Live network arcs whose start or end has no live node within ``r``."""
    arcs = live(net_arc)
    first, last = first_vertex("the_geom"), last_vertex("the_geom")
    ends = arcs.select("arc_id", "expl_id", first["x"].alias("sx"), first["y"].alias("sy"), last["x"].alias("ex"), last["y"].alias("ey"))
    coords = ends.select(F.col("sx").alias("x"), F.col("sy").alias("y")).unionByName(ends.select(F.col("ex").alias("x"), F.col("ey").alias("y")))
    nodes = live(net_node).select(F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    covered = checks.covered_coordinates(coords, nodes, r).withColumn("_hit", F.lit(True))
    s = covered.select(F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("_hit").alias("_s"))
    e = covered.select(F.col("x").alias("ex"), F.col("y").alias("ey"), F.col("_hit").alias("_e"))
    out = ends.join(s, ["sx", "sy"], "left").join(e, ["ex", "ey"], "left")
    flagged = out.select("arc_id", F.col("_s").isNull().alias("start_missing"), F.col("_e").isNull().alias("end_missing"), "expl_id")
    return flagged.filter(F.col("start_missing") | F.col("end_missing"))


def load_arcs(staged: DataFrame, gate: DataFrame, nodes: DataFrame, topocontrol: bool = False, delivered: DataFrame | None = None) -> DataFrame:
    """Loaded arcs of passing batches with ``node_1`` and ``node_2`` from the live nodes within 0.5."""
    rows = loaded_rows(ARC, staged, gate, topocontrol)
    ends = end_nodes(rows, nodes, "arc_id", delivered=delivered)
    return spatial.join_features(rows, ends, ["arc_id"], "left")


def load_nodes(staged: DataFrame, gate: DataFrame, topocontrol: bool = False) -> DataFrame:
    return loaded_rows(NODE, staged, gate, topocontrol)


def load_connecs(staged: DataFrame, gate: DataFrame, topocontrol: bool = False) -> DataFrame:
    """Loaded connecs; the supplied ``arc_id`` is cleared, since the service arc comes from links."""
    return loaded_rows(CONNEC, staged, gate, topocontrol).withColumn("arc_id", F.lit(None).cast("string"))


def load_links(staged: DataFrame, gate: DataFrame, starts: DataFrame, exits: DataFrame) -> DataFrame:
    """Links of passing batches with the connec they start at and the arc or connec they leave to."""
    passing = passing_batches(gate, "LINK", topocontrol=False)
    rows = staged.join(passing, "batch_id", "left_semi").dropDuplicates()
    starts, exits = (matches.join(passing, "batch_id", "left_semi") for matches in (starts, exits))
    s = starts.select("batch_id", "id", F.col("connec_id").alias("feature_id"))
    e = exits.select("batch_id", "id", "exit_type", "exit_id")
    out = spatial.join_features(spatial.join_features(rows, s, ["batch_id", "id"], "left"), e, ["batch_id", "id"], "left")
    return out.select(
        F.concat_ws(":", "batch_id", "id").alias("link_id"), "batch_id", "state", "expl_id", "the_geom", "feature_id", "exit_type", "exit_id"
    )


def unconnected_arc_count(loaded_arcs: DataFrame) -> DataFrame:
    """Per loaded batch: arcs without ``node_1`` or ``node_2``, critical when any exist."""
    g = loaded_arcs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_loaded"), F.count_if(F.col("node_1").isNull() | F.col("node_2").isNull()).alias("n_unconnected")
    )
    return g.select(
        "batch_id",
        F.col("n_loaded").cast("long"),
        F.col("n_unconnected").cast("long"),
        F.when(F.col("n_unconnected") > 0, F.lit(3)).otherwise(F.lit(1)).cast("int").alias("level"),
    )


NODE_TABLE_COLUMNS = ("node_id", "nodecat_id", "state", "state_type", "expl_id", "sector_id", "elevation", "the_geom", "lastupdate")


def without_batches(table: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """A network table without the rows that the listed batches have loaded, which their ids (``batch_id:id``) tell."""
    owner = F.col(key).substr(F.lit(1), F.length(key) - F.length(F.substring_index(key, ":", -1)) - 1)
    return table.join(batches.select("batch_id").distinct(), owner == F.col("batch_id"), "left_anti")


def merge_features(table: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Upsert by ``key``: rows of a network table that no loaded row replaces, plus the loaded rows, with the table's columns."""
    kept = table.join(loaded.select(key), key, "left_anti").select(*table.columns)
    return kept.unionByName(loaded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema]))


def merge_nodes(net_node: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert: network nodes not replaced by a loaded node, plus the loaded nodes."""
    return merge_features(net_node.select(*NODE_TABLE_COLUMNS), loaded, "node_id")


def remaining_features(network: dict[str, DataFrame], expl_id: int) -> DataFrame:
    """Network features outside one exploitation: ``feature_type, feature_id, expl_id``.  Nothing cascades."""
    frames = [
        network["net_node"].select(F.lit("NODE").alias("feature_type"), F.col("node_id").alias("feature_id"), "expl_id"),
        network["net_arc"].select(F.lit("ARC").alias("feature_type"), F.col("arc_id").alias("feature_id"), "expl_id"),
        network["net_connec"].select(F.lit("CONNEC").alias("feature_type"), F.col("connec_id").alias("feature_id"), "expl_id"),
    ]
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.filter(~F.col("expl_id").eqNullSafe(F.lit(expl_id)))


def delete_ids(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """A network table without the rows whose ``key`` is listed in ``ids`` (an anti join; nothing cascades)."""
    return table.join(ids.select(key).distinct(), key, "left_anti")


def delete_exploitation(table: DataFrame, expl_id: int) -> DataFrame:
    """A network table without the rows of one exploitation (rows with null ``expl_id`` stay)."""
    return table.filter(~F.col("expl_id").eqNullSafe(F.lit(expl_id)))


def live_features(network: dict[str, DataFrame]) -> DataFrame:
    """Live rows of the three network tables: ``feature_type, feature_id, catalog_id, state, expl_id``."""
    parts = [
        ("NODE", "net_node", "node_id", "nodecat_id"),
        ("ARC", "net_arc", "arc_id", "arccat_id"),
        ("CONNEC", "net_connec", "connec_id", "connecat_id"),
    ]
    frames = [
        live(network[table]).select(F.lit(ft).alias("feature_type"), F.col(k).alias("feature_id"), F.col(c).alias("catalog_id"), "state", "expl_id")
        for ft, table, k, c in parts
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def link_parents(starts: DataFrame, exits: DataFrame, net_connec: DataFrame) -> DataFrame:
    """One parent per live connec that starts a link: the exit of its link with the lowest ``(batch_id, id)``.

    Returns ``connec_id, batch_id, exit_type, exit_id``.  Links need a start connec and
    an exit.
    """
    links = starts.filter(F.col("connec_id").isNotNull()).select("batch_id", "id", "connec_id").join(
        exits.filter(F.col("exit_type").isNotNull()).select("batch_id", "id", "exit_type", "exit_id"), ["batch_id", "id"]
    )
    links = links.join(live(net_connec).select("connec_id"), "connec_id", "left_semi")
    first = links.groupBy("connec_id").agg(F.min(F.struct("batch_id", "id", "exit_type", "exit_id")).alias("_l"))
    return first.select("connec_id", F.col("_l.batch_id").alias("batch_id"), F.col("_l.exit_type").alias("exit_type"), F.col("_l.exit_id").alias("exit_id"))


def propagate_service_arc(parents: DataFrame) -> DataFrame:
    """Resolve each connec's serving arc by following its chain of parent connecs.

    Pointer jumping: every round replaces a pointer to a connec by that
    connec's own pointer, doubling the distance covered, so a chain of length
    ``L`` resolves in ``log2(L)`` rounds.  A round that resolves nothing new
    ends the loop; cycles and chains into a connec without a parent keep a
    null ``arc_id``.  Each round's state is checkpointed to the shared
    checkpoint folder, so lineage stays short and a lost executor only costs
    the current round.  Returns ``connec_id, arc_id, hops``.
    """
    state = parents.select(
        "connec_id",
        F.when(F.col("exit_type") == "ARC", F.col("exit_id")).alias("arc_id"),
        F.when(F.col("exit_type") == "CONNEC", F.col("exit_id")).alias("via"),
        F.lit(1).alias("hops"),
    ).checkpoint()
    resolved = state.filter(F.col("arc_id").isNotNull()).count()
    while True:
        pending = state.filter(F.col("via").isNotNull()).count()
        if pending == 0:
            break
        target = state.select(F.col("connec_id").alias("via"), F.col("arc_id").alias("_arc"), F.col("via").alias("_via"), F.col("hops").alias("_hops"))
        stepped = state.join(target, "via", "left")
        # A pointer into a connec that has no parent can never resolve: drop it.
        dead = F.col("via").isNotNull() & F.col("_hops").isNull()
        state = stepped.select(
            "connec_id",
            F.coalesce(F.col("arc_id"), F.col("_arc")).alias("arc_id"),
            F.when(dead, F.lit(None)).when(F.col("via").isNotNull(), F.col("_via")).alias("via"),
            F.when(F.col("via").isNotNull() & ~dead, F.col("hops") + F.col("_hops")).otherwise(F.col("hops")).alias("hops"),
        ).select("connec_id", "arc_id", F.when(F.col("arc_id").isNotNull(), F.lit(None)).otherwise(F.col("via")).alias("via"), "hops")
        state = state.checkpoint()
        now = state.filter(F.col("arc_id").isNotNull()).count()
        if now == resolved:
            break
        resolved = now
    return state.select(
        "connec_id", "arc_id", F.when(F.col("arc_id").isNotNull(), F.col("hops")).cast("int").alias("hops")
    )

