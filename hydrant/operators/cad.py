"""Checks and loads for CAD drawing deliveries.

Drawing entities are untyped: a layer name stands for the catalog id and the
geometry kind decides whether an entity is a node (point) or a pipe (line).
The check finds points that duplicate existing nodes, lines whose ends meet no
drawing point, where new junctions are needed, and layers no catalog knows.
The load turns the drawing into nodes, junctions and arcs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hydrant.functions.geometry import first_vertex, last_vertex, line_xy, polygon_xy, xy
from hydrant.operators import spatial
from hydrant.session import stored

# Radii in map units: a drawing point overlaps a node, and a line end meets a
# drawing point, within R_OVERLAP; a loose line end reaches an existing node
# within R_END_NODE.
R_OVERLAP = 0.01
R_END_NODE = 0.1

# Placeholder catalog entry for junctions created at loose line ends.
JUNCTION_CATALOG_ID = "DXF_JUN_CAT"
JUNCTION_TYPE_ID = "DXF_JUN"
# Types given to catalog entries added for unknown drawing layers.
NEW_NODE_TYPE = "JUNCTION"
NEW_ARC_TYPE = "PIPE"

KINDS = ("point", "line", "polygon")


@dataclass(frozen=True)
class LoadParams:
    """Values stamped on every feature a drawing load creates."""

    state_type: int = 2
    workcat_id: str | None = "WK-2026-0001"
    builtdate: _dt.datetime | None = _dt.datetime(2026, 1, 1)
    # Drainage (UD) projects also record a node and an arc type on loaded features.
    project_type: str = "WS"
    node_type: str | None = None
    arc_type: str | None = None


def with_project_types(nodes_or_arcs: DataFrame, params: LoadParams, kind: str, junction: bool = False) -> DataFrame:
    """Add ``node_type`` (or ``arc_type``) for drainage projects; water supply tables stay as they are.

    Junctions at loose ends always get the placeholder junction type.
    """
    if params.project_type != "UD":
        return nodes_or_arcs
    if kind == "node":
        value = JUNCTION_TYPE_ID if junction else params.node_type
        return nodes_or_arcs.withColumn("node_type", F.lit(value).cast("string"))
    return nodes_or_arcs.withColumn("arc_type", F.lit(params.arc_type).cast("string"))


# --- entity views -----------------------------------------------------------


def split_by_kind(entities: DataFrame) -> DataFrame:
    """Entities whose named geometry is present, with vertex counts.

    A point has one vertex, a line its vertex count, a polygon the total over
    its rings.
    """
    ring_sizes = F.aggregate(F.col("polygon"), F.lit(0), lambda acc, ring: acc + F.coalesce(F.size(ring), F.lit(0)))
    n = (
        F.when(F.col("kind") == "point", F.lit(1))
        .when(F.col("kind") == "line", F.size("line"))
        .otherwise(ring_sizes)
    )
    present = (
        ((F.col("kind") == "point") & F.col("point").isNotNull())
        | ((F.col("kind") == "line") & F.col("line").isNotNull())
        | ((F.col("kind") == "polygon") & F.col("polygon").isNotNull())
    )
    return entities.filter(present).select("id", "batch_id", "kind", "layer", n.cast("int").alias("n_vertices"))


def flatten_z(entities: DataFrame) -> DataFrame:
    """Every vertex of every geometry reduced to x and y; nesting, order and nulls kept."""
    return entities.select("id", "kind", xy("point").alias("point"), line_xy("line").alias("line"), polygon_xy("polygon").alias("polygon"))


def drawing_points(entities: DataFrame) -> DataFrame:
    """``batch_id, id, layer, x, y`` of point entities with a point."""
    pts = entities.filter((F.col("kind") == "point") & F.col("point").isNotNull())
    return pts.select("batch_id", "id", "layer", F.col("point.x").cast("double").alias("x"), F.col("point.y").cast("double").alias("y"))


def drawing_lines(entities: DataFrame) -> DataFrame:
    """``batch_id, id, layer, line`` (x and y only) of line entities with at least one vertex."""
    lines = entities.filter((F.col("kind") == "line") & (F.size("line") > 0))
    return lines.select("batch_id", "id", "layer", line_xy("line").alias("line"))


def line_ends(lines: DataFrame) -> DataFrame:
    """``batch_id, line_id, line_end, x, y``: the first and last vertex of each line."""
    first, last = first_vertex("line"), last_vertex("line")
    ends = F.array(
        F.struct(F.lit("start").alias("line_end"), first["x"].alias("x"), first["y"].alias("y")),
        F.struct(F.lit("end").alias("line_end"), last["x"].alias("x"), last["y"].alias("y")),
    )
    return lines.select("batch_id", F.col("id").alias("line_id"), F.inline(ends))


# --- check rules ------------------------------------------------------------


def _node_groups(net_node: DataFrame) -> DataFrame:
    nodes = net_node.select("node_id", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    return spatial.coordinate_groups(nodes, "x", "y", "node_id")


def overlapping_points(entities: DataFrame, net_node: DataFrame, r: float = R_OVERLAP) -> DataFrame:
    """Drawing points with an existing node of any state within ``r``.

    ``n_nodes`` counts the nodes in range; ``nearest_node_id`` is the closest
    (lowest id on ties).  Two nodes in range still give one row.
    """
    pts = drawing_points(entities)
    coords = pts.select("x", "y").distinct()
    pairs = spatial.pairs_within(coords, _node_groups(net_node), r)
    per_coord = pairs.groupBy("x", "y").agg(F.sum("on").alias("n_nodes"), F.min(F.struct("dist", "omin_id")).alias("_best"))
    out = pts.join(per_coord, ["x", "y"])
    return out.select("batch_id", "id", "layer", "x", "y", F.col("n_nodes").cast("long"), F.col("_best.omin_id").alias("nearest_node_id"))


def covered_ends(ends: DataFrame, points: DataFrame, r: float = R_OVERLAP) -> DataFrame:
    """Distinct ``batch_id, x, y`` of line ends with a drawing point of the same batch within ``r``."""
    groups = spatial.coordinate_groups(points, "x", "y", None, by=["batch_id"])
    coords = ends.select("batch_id", "x", "y").distinct()
    return spatial.keys_with_match(coords, groups, r, ["x", "y"], "left_semi", on=["batch_id"])


def dangling_lines(entities: DataFrame, r: float = R_OVERLAP) -> DataFrame:
    """Lines whose start or end has no drawing point of their batch within ``r``.

    Returns ``batch_id, id, layer, start_missing, end_missing``.
    """
    lines = drawing_lines(entities)
    ends = line_ends(lines)
    covered = covered_ends(ends, drawing_points(entities), r).withColumn("_hit", F.lit(True))
    flagged = ends.join(covered, ["batch_id", "x", "y"], "left")
    per_line = flagged.groupBy("batch_id", "line_id").agg(
        F.bool_or((F.col("line_end") == "start") & F.col("_hit").isNull()).alias("start_missing"),
        F.bool_or((F.col("line_end") == "end") & F.col("_hit").isNull()).alias("end_missing"),
    )
    loose = per_line.filter(F.col("start_missing") | F.col("end_missing")).withColumnRenamed("line_id", "id")
    return loose.join(lines.select("batch_id", "id", "layer"), ["batch_id", "id"]).select("batch_id", "id", "layer", "start_missing", "end_missing")


def dangling_ends(entities: DataFrame, r: float = R_OVERLAP) -> DataFrame:
    """Both ends of every dangling line, covered or not: ``batch_id, line_id, line_end, x, y``."""
    loose = dangling_lines(entities, r).select("batch_id", F.col("id").alias("line_id"))
    return line_ends(drawing_lines(entities)).join(loose, ["batch_id", "line_id"], "left_semi")


def _end_node_pairs(ends: DataFrame, net_node: DataFrame, r_end: float) -> tuple[DataFrame, DataFrame]:
    """Distinct end coordinates paired with distinct node coordinates within ``r_end``, and the node rows.

    Both the junction proposals and the existing-node matches use this one
    distance join, so a drawing check plans it once.
    """
    node_xy = net_node.select(
        "node_id", "nodecat_id", "state", "expl_id", F.col("the_geom.x").alias("ox"), F.col("the_geom.y").alias("oy")
    ).filter(F.col("ox").isNotNull() & F.col("oy").isNotNull())
    node_coords = node_xy.select("ox", "oy").distinct()
    coord_pairs = spatial.pairs_within(ends.select("x", "y").distinct(), node_coords, r_end)
    return coord_pairs, node_xy


def new_end_nodes(entities: DataFrame, net_node: DataFrame, r_end: float = R_END_NODE) -> DataFrame:
    """Proposed junction positions: ``batch_id, x, y, n_ends``.

    An end of a dangling line is proposed when no existing node (any state)
    lies within ``r_end`` and no drawing point of the batch has exactly its
    coordinates.  Coordinates compare as exact doubles, so ends 1 mm apart
    stay separate proposals.
    """
    ends = dangling_ends(entities)
    coord_pairs, _nodes = _end_node_pairs(ends, net_node, r_end)
    near_node = coord_pairs.select("x", "y").distinct()
    exact_points = drawing_points(entities).select("batch_id", "x", "y").distinct()
    free = ends.join(near_node, ["x", "y"], "left_anti").join(exact_points, ["batch_id", "x", "y"], "left_anti")
    return free.groupBy("batch_id", "x", "y").agg(F.count(F.lit(1)).alias("n_ends"))


def existing_end_nodes(entities: DataFrame, net_node: DataFrame, r_end: float = R_END_NODE) -> DataFrame:
    """Every existing node within ``r_end`` of either end of a dangling line.

    One row per (line, end, node); a node reached by several ends repeats.
    Coordinates are matched first and expanded to nodes afterwards, so a
    crowd of coincident nodes is one row in the distance join.
    """
    ends = dangling_ends(entities)
    coord_pairs, node_xy = _end_node_pairs(ends, net_node, r_end)
    out = ends.join(coord_pairs, ["x", "y"]).join(node_xy, ["ox", "oy"])
    return out.select(
        "batch_id",
        "line_id",
        "line_end",
        "node_id",
        "nodecat_id",
        "state",
        "expl_id",
        F.col("ox").alias("x"),
        F.col("oy").alias("y"),
        "dist",
    )


def _known_ids(asset_catalog: DataFrame, feature_type: str, name: str) -> DataFrame:
    return asset_catalog.filter(F.col("feature_type") == feature_type).select(F.col("id").alias(name)).distinct()


def unknown_layers(entities: DataFrame, asset_catalog: DataFrame) -> DataFrame:
    """``batch_id, kind, layer, n_entities`` of point layers that are no NODE id and line layers that are no ARC id.

    Exact text comparison; null layers are skipped, polygons ignored, and
    entities count whatever their geometry.
    """
    ents = entities.filter(F.col("layer").isNotNull())
    pts = ents.filter(F.col("kind") == "point").join(_known_ids(asset_catalog, "NODE", "layer"), "layer", "left_anti")
    lns = ents.filter(F.col("kind") == "line").join(_known_ids(asset_catalog, "ARC", "layer"), "layer", "left_anti")
    both = pts.select("batch_id", "kind", "layer").unionByName(lns.select("batch_id", "kind", "layer"))
    return both.groupBy("batch_id", "kind", "layer").agg(F.count(F.lit(1)).alias("n_entities"))


def unknown_layer_summary(unknown: DataFrame) -> DataFrame:
    """Per batch and kind: how many unknown layers and their names, sorted, joined by ', '.

    The list per (batch, kind) holds distinct layer names only, which a
    drawing keeps to a handful.
    """
    g = unknown.groupBy("batch_id", "kind").agg(F.array_sort(F.collect_set("layer")).alias("_layers"))
    return g.select("batch_id", "kind", F.size("_layers").cast("long").alias("n_layers"), F.array_join("_layers", ", ").alias("layers"))


def node_proposals(entities: DataFrame, net_node: DataFrame) -> DataFrame:
    """The node proposals of a drawing check, tagged DUPLICATED, NEW or EXISTS."""
    cols = ("batch_id", "tag", "entity_id", "line_end", "node_id", "x", "y")
    null_s = F.lit(None).cast("string")
    dup = overlapping_points(entities, net_node).select(
        "batch_id", F.lit("DUPLICATED").alias("tag"), F.col("id").alias("entity_id"), null_s.alias("line_end"), null_s.alias("node_id"), "x", "y"
    )
    new = new_end_nodes(entities, net_node).select(
        "batch_id", F.lit("NEW").alias("tag"), null_s.alias("entity_id"), null_s.alias("line_end"), null_s.alias("node_id"), "x", "y"
    )
    exists = existing_end_nodes(entities, net_node).select(
        "batch_id", F.lit("EXISTS").alias("tag"), F.col("line_id").alias("entity_id"), "line_end", "node_id", "x", "y"
    )
    return dup.unionByName(new).unionByName(exists).select(*cols)


# Rules of the drawing report, in report order, and whether a hit is a warning.
CAD_RULES = (
    ("overlapping_points", True),
    ("dangling_lines", True),
    ("new_end_nodes", False),
    ("existing_end_nodes", False),
    ("unknown_node_layers", True),
    ("unknown_arc_layers", True),
)


def check_report(entities: DataFrame, net_node: DataFrame, asset_catalog: DataFrame) -> DataFrame:
    """Per drawing batch, the six rule counts with level and report position."""
    batches = entities.select("batch_id").distinct()
    unknown = unknown_layers(entities, asset_catalog)
    counts = [
        overlapping_points(entities, net_node).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", F.lit("overlapping_points")),
        dangling_lines(entities).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", F.lit("dangling_lines")),
        new_end_nodes(entities, net_node).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", F.lit("new_end_nodes")),
        existing_end_nodes(entities, net_node).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", F.lit("existing_end_nodes")),
        unknown.filter(F.col("kind") == "point")
        .groupBy("batch_id")
        .agg(F.count_distinct("layer").alias("n"))
        .withColumn("rule", F.lit("unknown_node_layers")),
        unknown.filter(F.col("kind") == "line")
        .groupBy("batch_id")
        .agg(F.count_distinct("layer").alias("n"))
        .withColumn("rule", F.lit("unknown_arc_layers")),
    ]
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    rule_rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(i).alias("rule_order"), F.lit(w).alias("warns")) for i, (r, w) in enumerate(CAD_RULES)])
    base = batches.select("batch_id", F.inline(rule_rows))
    out = base.join(all_counts, ["batch_id", "rule"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    level = F.when(F.col("warns") & (n > 0), F.lit(2)).otherwise(F.lit(1))
    scored = out.select("batch_id", "rule", n.alias("n"), level.cast("int").alias("level"), "rule_order")
    w = Window.partitionBy("batch_id").orderBy(F.desc("level"), "rule_order")
    return scored.select("batch_id", "rule", "n", "level", F.row_number().over(w).cast("int").alias("position"))


# --- catalogs ---------------------------------------------------------------


CATALOG_COLUMNS = ("id", "feature_type", "type_id", "active", "descript")


def ensure_junction_catalog(asset_catalog: DataFrame) -> DataFrame:
    """The catalog with an active placeholder junction entry; idempotent."""
    spark = asset_catalog.sparkSession
    fixed = asset_catalog.select(
        "id",
        "feature_type",
        "type_id",
        F.when(F.col("id") == JUNCTION_CATALOG_ID, F.lit(True)).otherwise(F.col("active")).alias("active"),
        "descript",
    )
    entry = spark.createDataFrame(
        [(JUNCTION_CATALOG_ID, "NODE", JUNCTION_TYPE_ID, True, None)],
        "id string, feature_type string, type_id string, active boolean, descript string",
    )
    missing = entry.join(asset_catalog.select("id"), "id", "left_anti")
    return fixed.unionByName(missing)


def catalog_additions(entities: DataFrame, asset_catalog: DataFrame) -> DataFrame:
    """Per drawing batch an entry for each of its layers that the catalog lacks (node or arc)."""
    return unknown_layers(entities, asset_catalog).select(
        "batch_id",
        F.col("layer").alias("id"),
        F.when(F.col("kind") == "point", "NODE").otherwise("ARC").alias("feature_type"),
        F.when(F.col("kind") == "point", NEW_NODE_TYPE).otherwise(NEW_ARC_TYPE).alias("type_id"),
        F.lit(True).alias("active"),
        F.lit(None).cast("string").alias("descript"),
    )


def extend_catalogs(entities: DataFrame, asset_catalog: DataFrame) -> DataFrame:
    """The catalog plus an entry for every unknown drawing layer (node or arc); idempotent."""
    added = catalog_additions(entities, asset_catalog).select(*CATALOG_COLUMNS).distinct()
    return asset_catalog.select(*CATALOG_COLUMNS).unionByName(added)


# --- loads ------------------------------------------------------------------


def with_load_stamp(df: DataFrame, state_types: DataFrame, params: LoadParams, with_work: bool = True) -> DataFrame:
    """Add the load's ``state_type``, its ``state`` (from the lookup), ``workcat_id`` and ``builtdate``."""
    state = state_types.filter(F.col("id") == params.state_type).agg(F.max("state").cast("smallint")).scalar()
    out = df.withColumn("state_type", F.lit(params.state_type).cast("smallint")).withColumn("state", state)
    work = F.lit(params.workcat_id if with_work else None).cast("string")
    built = F.lit(params.builtdate if with_work else None).cast("timestamp_ntz")
    return out.withColumn("workcat_id", work).withColumn("builtdate", built)


def load_nodes(entities: DataFrame, net_node: DataFrame, state_types: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Drawing points that overlap no existing node, as network nodes (catalog = layer).

    Repeated points at one position are all kept; null layers are not loaded.
    """
    pts = drawing_points(entities).filter(F.col("layer").isNotNull())
    dup = overlapping_points(entities, net_node).select("batch_id", "id")
    keep = pts.join(dup, ["batch_id", "id"], "left_anti")
    out = with_load_stamp(keep, state_types, params)
    return out.select(
        F.concat_ws(":", "batch_id", "id").alias("node_id"),
        "batch_id",
        F.col("layer").alias("nodecat_id"),
        "state",
        "state_type",
        "workcat_id",
        "builtdate",
        F.struct("x", "y").alias("the_geom"),
        F.col("id").alias("source_id"),
    )


def junction_id(batch_id, x, y):
    """Deterministic node id of a junction: batch, then the exact coordinates."""
    return F.concat_ws(":", batch_id, F.lit("J"), x.cast("string"), y.cast("string"))


def load_junctions(entities: DataFrame, net_node: DataFrame, state_types: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Placeholder junction nodes at proposed loose-end positions (no work id or build date)."""
    out = with_load_stamp(new_end_nodes(entities, net_node), state_types, params, with_work=False)
    return out.select(
        "batch_id",
        junction_id(F.col("batch_id"), F.col("x"), F.col("y")).alias("node_id"),
        F.lit(JUNCTION_CATALOG_ID).alias("nodecat_id"),
        "state",
        "state_type",
        "workcat_id",
        "builtdate",
        "x",
        "y",
    )


def dedupe_lines(entities: DataFrame) -> DataFrame:
    """One row per group of identical lines of a batch: lowest id, its layer, group size, vertices.

    Lines compare by their x, y vertex list in order (z ignored, layer not
    considered), so a reversed copy is a different line.  Grouping on the
    vertex list is a partial aggregate, so many copies of one line fold
    before the shuffle.
    """
    lines = entities.filter((F.col("kind") == "line") & F.col("line").isNotNull()).select("batch_id", "id", "layer", line_xy("line").alias("line"))
    g = lines.groupBy("batch_id", "line").agg(F.min(F.struct("id", "layer")).alias("_first"), F.count(F.lit(1)).alias("n_copies"))
    return g.select(
        "batch_id",
        F.col("_first.id").alias("id"),
        F.col("_first.layer").alias("layer"),
        F.col("n_copies").cast("long"),
        F.size("line").cast("int").alias("n_vertices"),
        "line",
    )


def load_arcs(entities: DataFrame, state_types: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Distinct drawing lines with a layer, as network arcs (catalog = layer)."""
    lines = drawing_lines(entities).filter(F.col("layer").isNotNull())
    g = lines.groupBy("batch_id", "line").agg(F.min(F.struct("id", "layer")).alias("_first"))
    out = with_load_stamp(g, state_types, params)
    return out.select(
        F.concat_ws(":", "batch_id", F.col("_first.id")).alias("arc_id"),
        "batch_id",
        F.col("_first.layer").alias("arccat_id"),
        "state",
        "state_type",
        "workcat_id",
        "builtdate",
        F.col("line").alias("the_geom"),
        F.col("_first.id").alias("source_id"),
    )


def loaded_features(entities: DataFrame, net_node: DataFrame, state_types: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Everything a drawing load creates, one row per feature: nodes, junctions, arcs."""
    nodes = load_nodes(entities, net_node, state_types, params).select(
        "batch_id",
        F.lit("node").alias("kind"),
        F.col("source_id").alias("_sid"),
        F.col("node_id"),
        F.col("nodecat_id").alias("catalog_id"),
        "state",
        "state_type",
        "workcat_id",
        "builtdate",
        F.col("the_geom.x").alias("x"),
        F.col("the_geom.y").alias("y"),
        F.lit(1).alias("n_vertices"),
    )
    junctions = load_junctions(entities, net_node, state_types, params).select(
        "batch_id",
        F.lit("junction").alias("kind"),
        F.lit(None).cast("string").alias("_sid"),
        "node_id",
        F.col("nodecat_id").alias("catalog_id"),
        "state",
        "state_type",
        "workcat_id",
        "builtdate",
        "x",
        "y",
        F.lit(1).alias("n_vertices"),
    )
    arcs = load_arcs(entities, state_types, params).select(
        "batch_id",
        F.lit("arc").alias("kind"),
        F.col("source_id").alias("_sid"),
        F.col("arc_id").alias("node_id"),
        F.col("arccat_id").alias("catalog_id"),
        "state",
        "state_type",
        "workcat_id",
        "builtdate",
        F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"),
        F.size("the_geom").alias("n_vertices"),
    )
    return nodes.unionByName(junctions).unionByName(arcs)


def load_report(
    entities: DataFrame, net_node: DataFrame, state_types: DataFrame, plan_psector: DataFrame, params: LoadParams, user: str | None, loaded: DataFrame | None = None
) -> DataFrame:
    """Per drawing batch and kind of feature: how many a load inserts, none included, and the parameters it uses.

    ``psector`` is the user's default plan sector, for planned loads (state 2) only.
    ``loaded`` has the ``batch_id`` and ``kind`` of every loaded feature, if the load has been done.
    """
    loaded = loaded_features(entities, net_node, state_types, params) if loaded is None else loaded
    counts = loaded.groupBy("batch_id", "kind").agg(F.count("*").alias("n_inserted"))
    types = (("node", NEW_NODE_TYPE), ("junction", JUNCTION_TYPE_ID), ("arc", NEW_ARC_TYPE))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(type_id).alias("type_id")) for kind, type_id in types])
    rows = entities.select("batch_id").distinct().select("batch_id", F.inline(kinds)).join(counts, ["batch_id", "kind"], "left")
    stamped = with_load_stamp(rows, state_types, params)
    own_sector = plan_psector.filter(F.col("cur_user") == user).agg(F.max("name")).scalar()
    with_work = F.col("kind") != "junction"
    return stamped.select(
        "batch_id",
        "kind",
        F.coalesce("n_inserted", F.lit(0)).cast("long").alias("n_inserted"),
        "type_id",
        "state",
        "state_type",
        F.when(with_work, F.col("workcat_id")).alias("workcat_id"),
        F.when(with_work, F.col("builtdate")).alias("builtdate"),
        F.lit(False).alias("topocontrol"),
        F.when(F.col("state") == 2, own_sector).alias("psector"),
    )


# --- drawings one after another ---------------------------------------------


def _first_places(nodes: DataFrame, junctions: DataFrame) -> DataFrame:
    """For each position and kind of new node the first drawing that shows it: ``kind, x, y, path, r``.

    Later drawings that show exactly the same position never load it: whatever
    keeps it out of the first one keeps it out of them as well.
    """
    at = nodes.select("batch_id", F.lit("node").alias("kind"), F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    both = at.unionByName(junctions.select("batch_id", F.lit("junction").alias("kind"), "x", "y"))
    reach = F.when(F.col("kind") == "node", R_OVERLAP).otherwise(R_END_NODE)
    return both.groupBy("kind", "x", "y").agg(F.min("batch_id").alias("path")).withColumn("r", reach)


def places_in_order(places: DataFrame) -> DataFrame:
    """Of the places from ``_first_places`` those that load when each drawing finds the nodes of all earlier ones.

    A place is blocked by a loaded one of an earlier drawing within its own reach ``r``.  In every
    round those are decided whose earlier neighbours all are, for all drawings at once.  So there are as many
    rounds as the longest row of neighbours, however many drawings there are.
    """
    others = places.select(F.col("kind").alias("okind"), F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("path").alias("opath"))
    near = spatial.pairs_within(places, others, R_END_NODE).where("dist <= r and opath < path")
    near = stored(near.select("kind", "x", "y", "okind", "ox", "oy"), "earlier-neighbours")
    key, other = ["kind", "x", "y"], ["okind", "ox", "oy"]
    # Places without an earlier neighbour load.
    decided = stored(places.select(*key).join(near, key, "left_anti").withColumn("loads", F.lit(True)), "places")
    while not near.isEmpty():
        known = decided.select(*[F.col(k).alias(o) for k, o in zip(key, other)], "loads")
        state = near.join(known, other, "left").groupBy(*key).agg(F.bool_or(F.coalesce("loads", F.lit(False))).alias("blocked"), F.count_if(F.col("loads").isNull()).alias("open"))
        new = stored(state.where("blocked or open = 0").select(*key, (~F.col("blocked")).alias("loads")), "places")
        decided, near = decided.unionByName(new), stored(near.join(new, key, "left_anti"), "earlier-neighbours")
    return decided.where("loads").drop("loads")


def load_in_order(entities: DataFrame, net_node: DataFrame, state_types: DataFrame, asset_catalog: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """What drawings load one after another, in order of their ``path``, into a network that grows with each.

    One row per loaded feature: ``path, kind, source_id, catalog_id, x, y, added_by``.  A
    position that an earlier drawing has loaded is not loaded again.
    ``added_by`` is the first drawing with the feature's layer, if the catalog lacks it.
    """
    drawings = entities.withColumn("batch_id", F.col("path"))
    found = stored(loaded_features(drawings, net_node, state_types, params).select(F.col("batch_id").alias("path"), "kind", F.col("_sid").alias("source_id"), "catalog_id", "x", "y"), "drawing-features")
    points = found.where("kind != 'arc'").select(F.col("path").alias("batch_id"), "kind", F.struct("x", "y").alias("the_geom"), "x", "y")
    places = stored(_first_places(points.where("kind = 'node'"), points.where("kind = 'junction'")), "first-places")
    loading = places.join(places_in_order(places), ["kind", "x", "y"], "left_semi").select("kind", "x", "y", "path")
    new_nodes = found.join(loading, ["kind", "x", "y", "path"], "left_semi")
    loaded = new_nodes.unionByName(found.where("kind = 'arc'"))

    known = asset_catalog.select(F.col("feature_type"), F.col("id").alias("catalog_id"))
    firsts = []
    for kind, feature_type, rows in (("node", "NODE", drawing_points(drawings)), ("arc", "ARC", drawing_lines(drawings))):
        layers = rows.where("layer is not null").groupBy(F.col("layer").alias("catalog_id")).agg(F.min("batch_id").alias("added_by"))
        firsts.append(layers.join(known.where(F.col("feature_type") == feature_type), "catalog_id", "left_anti").withColumn("kind", F.lit(kind)))
    return loaded.join(firsts[0].unionByName(firsts[1]), ["kind", "catalog_id"], "left").select("path", "kind", "source_id", "catalog_id", "x", "y", "added_by")
