"""Validation rules for staged deliveries.

Each rule returns a DataFrame of violations; ``staged_findings`` folds them
into one ``findings`` table ``(feature_type, batch_id, id, rule, level)``.
Levels: 3 critical, 2 warning, null for an optional-domain mismatch (which the
verdict turns into 3 only when the row has nothing worse).
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.functions.geometry import first_vertex, last_vertex
from hydrant.operators import spatial
from hydrant.operators.features import ARC, CONNEC, LINK, NODE, STAGED_TYPES, StagedType, StoredRows, distinct_parts, features, live, repeated_keys, stored_rows

# Radii in map units.  The node, connec and arc radii are delivery settings;
# the link radius is the fixed search distance of the link rules.
R_NODE = 0.1
R_CONNEC = 0.1
R_ARC = 0.5
R_LINK = 0.1


@dataclass(frozen=True)
class Radii:
    """A project's own search distances for the node, connec and arc rules."""

    node: float = R_NODE
    connec: float = R_CONNEC
    arc: float = R_ARC


# Coded columns checked against their value domains, in check order.
DOMAIN_COLUMNS = (
    "epa_type",
    "expl_id",
    "state",
    "state_type",
    "function_type",
    "category_type",
    "workcat_id",
    "sector_id",
    "dma_id",
    "presszone_id",
    "dqa_id",
    "minsector_id",
    "workcat_id_end",
    "workcat_id_plan",
    "buildercat_id",
    "ownercat_id",
    "fluid_type",
    "location_type",
    "muni_id",
    "postcode",
    "soilcat_id",
)
# Domain columns whose mismatch is critical; the others are optional.
MANDATORY_DOMAIN_COLUMNS = ("expl_id", "state", "state_type")

FINDING_COLUMNS = ("feature_type", "batch_id", "id", "rule", "level")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def checked_columns(staged: DataFrame, t: StagedType) -> list[str]:
    """The columns of a staged table that checks read."""
    return [c for c in staged.columns if c in ("batch_id", "id", "the_geom", t.catalog_col, *DOMAIN_COLUMNS)]


def checked_rows(staged: DataFrame, t: StagedType) -> StoredRows:
    """The distinct rows of a staged table with the columns that checks read, written once for all rules."""
    return stored_rows(staged, checked_columns(staged, t))


# --- duplicate keys ---------------------------------------------------------


def duplicate_keys(staged: DataFrame, feature_type: str) -> DataFrame:
    """Null ids and ids held by two or more distinct rows of one batch.

    Exact repeats count once.  Returns ``feature_type, batch_id, id, n_rows, level``.
    """
    return _duplicates(repeated_keys(distinct_parts(staged, ["batch_id", "id"])), feature_type)


def _duplicates(repeated: DataFrame, feature_type: str) -> DataFrame:
    return repeated.select(F.lit(feature_type).alias("feature_type"), "batch_id", "id", "n_rows", F.lit(3).alias("level"))


def duplicate_staged_keys(staged: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_keys`` over every staged table, keyed by feature type."""
    return _union([duplicate_keys(df, ft) for ft, df in staged.items()])


# --- proximity (nodes and connecs) -----------------------------------------


#: The columns that the proximity rules read.
POINT_COLUMNS = ("batch_id", "id", "the_geom")


def _feature_points(feats: DataFrame) -> DataFrame:
    return feats.select("batch_id", "id", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )


def proximity(feats: DataFrame, network: DataFrame, r: float, prefix: str) -> DataFrame:
    """Point features near another feature of their batch or near a live network point.

    Rules ``<prefix>_near_staged`` and ``<prefix>_near_network``, each with
    ``n_matches`` distinct partners and level 2.  Both sides are first grouped
    by coordinate, so a block of coincident points costs one join row.
    """
    pts = _feature_points(feats)
    coords_in_batch = pts.select("batch_id", "x", "y").distinct()

    staged_groups = spatial.coordinate_groups(pts, "x", "y", None, by=["batch_id"])
    near_staged = (
        spatial.pairs_within(coords_in_batch, staged_groups, r, on=["batch_id"])
        .groupBy("batch_id", "x", "y")
        .agg(F.sum("on").alias("_total"))
    )
    staged_rule = (
        spatial.join_features(pts, near_staged, ["batch_id", "x", "y"])
        .select("batch_id", "id", F.lit(f"{prefix}_near_staged").alias("rule"), (F.col("_total") - 1).alias("n_matches"))
        .filter(F.col("n_matches") > 0)
    )

    net = live(network).select(F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    net_groups = spatial.coordinate_groups(net, "x", "y", None)
    coords = pts.select("x", "y").distinct()
    near_net = spatial.pairs_within(coords, net_groups, r).groupBy("x", "y").agg(F.sum("on").alias("n_matches"))
    network_rule = spatial.join_features(pts, near_net, ["x", "y"]).select("batch_id", "id", F.lit(f"{prefix}_near_network").alias("rule"), "n_matches")

    return staged_rule.unionByName(network_rule).withColumn("n_matches", F.col("n_matches").cast("long")).withColumn("level", F.lit(2))


def node_proximity(stage_node: DataFrame, net_node: DataFrame, r: float = R_NODE) -> DataFrame:
    return proximity(features(stage_node, POINT_COLUMNS), net_node, r, "node")


def connec_proximity(stage_connec: DataFrame, net_connec: DataFrame, r: float = R_CONNEC) -> DataFrame:
    return proximity(features(stage_connec, POINT_COLUMNS), net_connec, r, "connec")


# --- arc ends ---------------------------------------------------------------


def _end_rows(feats: DataFrame) -> DataFrame:
    """``batch_id, id, line_end, x, y`` for the first and last vertex (null for empty geometry)."""
    first, last = first_vertex("the_geom"), last_vertex("the_geom")
    ends = F.array(
        F.struct(F.lit("start").alias("line_end"), first["x"].alias("x"), first["y"].alias("y")),
        F.struct(F.lit("end").alias("line_end"), last["x"].alias("x"), last["y"].alias("y")),
    )
    return feats.select("batch_id", "id", F.inline(ends))


def covered_coordinates(coords: DataFrame, network_points: DataFrame, r: float) -> DataFrame:
    """Distinct ``x, y`` of ``coords`` with a network point within ``r``."""
    groups = spatial.coordinate_groups(network_points, "x", "y", None)
    q = coords.select("x", "y").filter(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    return spatial.keys_with_match(q, groups, r, ["x", "y"], "left_semi")


def arc_endpoint_check(
    stage_arc: DataFrame, net_node: DataFrame, r: float = R_ARC, feats: DataFrame | None = None, delivered: DataFrame | None = None
) -> DataFrame:
    """Arc ends with no live network node within ``r``: ``batch_id, id, rule, level``.

    Only existing nodes count, so nodes of a delivery must be loaded before
    its arcs; ``delivered`` are such loaded nodes, which count for the arcs of
    their own ``batch_id`` only.  Null or empty geometry breaks both rules.  ``feats`` are the
    arc features when the caller has them already.
    """
    ends = _end_rows(features(stage_arc) if feats is None else feats)
    nodes = live(net_node).select(F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    covered = covered_coordinates(ends, nodes, r)
    unmatched = spatial.join_features(ends, covered, ["x", "y"], "left_anti")
    if delivered is not None:
        own = live(delivered).select("batch_id", F.col("the_geom.x").alias("ox"), F.col("the_geom.y").alias("oy")).distinct()
        coords = unmatched.select("batch_id", "x", "y").distinct()
        met = spatial.pairs_within(coords, own, r, on=["batch_id"]).select("batch_id", "x", "y").distinct()
        unmatched = spatial.join_features(unmatched, met, ["batch_id", "x", "y"], "left_anti")
    rule = F.when(F.col("line_end") == "start", "arc_start_unmatched").otherwise("arc_end_unmatched")
    return unmatched.select("batch_id", "id", rule.alias("rule"), F.lit(2).alias("level"))


# --- links ------------------------------------------------------------------


def nearest_point_id(query: DataFrame, points: DataFrame, id_col: str, r: float) -> DataFrame:
    """For distinct query ``x, y``: the nearest of ``points`` (lowest id on ties) within ``r``.

    Returns ``x, y, <id_col>, dist``.  Points are grouped by coordinate first,
    keeping the lowest id at each coordinate.
    """
    groups = spatial.coordinate_groups(points, "x", "y", id_col)
    q = query.select("x", "y").filter(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    best = spatial.nearest_within(q, groups, r, ["x", "y"], "omin_id")
    return best.select("x", "y", F.col("omin_id").alias(id_col), "dist")


def _network_points(network: DataFrame, id_col: str) -> DataFrame:
    return network.select(id_col, F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))


def _with_own(coords: DataFrame, best: DataFrame, own: DataFrame, id_col: str) -> DataFrame:
    """Per batch and coordinate the nearer of the network's match (``best``) and that among the batch's own features."""
    both = spatial.join_features(coords.select("batch_id", "x", "y").distinct(), best, ["x", "y"]).select("batch_id", "x", "y", id_col, "dist").unionByName(own)
    nearest = both.groupBy("batch_id", "x", "y").agg(F.min(F.struct("dist", id_col)).alias("_n"))
    return nearest.select("batch_id", "x", "y", F.col("_n")[id_col].alias(id_col), F.col("_n.dist").alias("dist"))


def _nearest_connec(coords: DataFrame, net_connec: DataFrame, r: float, own: DataFrame | None) -> DataFrame:
    """The live connec nearest to each ``x, y``, or with ``own`` connecs to each ``batch_id, x, y``."""
    best = nearest_point_id(coords, _network_points(live(net_connec), "connec_id"), "connec_id", r)
    if own is None:
        return best
    places = live(own).groupBy("batch_id", F.col("the_geom.x").alias("ox"), F.col("the_geom.y").alias("oy")).agg(F.min("connec_id").alias("connec_id"))
    placed = coords.select("batch_id", "x", "y").distinct()
    return _with_own(placed, best, spatial.nearest_within(placed, places, r, ["x", "y"], "connec_id", on=["batch_id"]), "connec_id")


def link_start_check(
    stage_link: DataFrame, net_connec: DataFrame, r: float = R_LINK, feats: DataFrame | None = None, delivered: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Nearest live connec to each link's first vertex: ``batch_id, id, connec_id, dist, level``.

    Connecs in ``delivered`` count for links of their own ``batch_id``.
    """
    feats = features(stage_link) if feats is None else feats
    own = (delivered or {}).get("CONNEC")
    first = first_vertex("the_geom")
    starts = feats.select("batch_id", "id", first["x"].alias("x"), first["y"].alias("y"))
    best = _nearest_connec(starts, net_connec, r, own)
    out = spatial.join_features(starts, best, ["x", "y"] if own is None else ["batch_id", "x", "y"], "left")
    return out.select("batch_id", "id", "connec_id", "dist", F.when(F.col("connec_id").isNull(), F.lit(2)).cast("int").alias("level"))


def link_exits(query: DataFrame, net_arc: DataFrame, net_connec: DataFrame, r: float = R_LINK, delivered: dict[str, DataFrame] | None = None) -> DataFrame:
    """Where distinct query points leave to: the nearest live arc within ``r``, else the nearest live connec.

    Returns ``x, y, exit_type, exit_id, exit_dist``, and ``batch_id`` before them if
    features are ``delivered``.  The connec search only runs for points no arc reached.
    """
    by = ["x", "y"] if delivered is None else ["batch_id", "x", "y"]
    q = query.select(*by).filter(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    on_arc = spatial.nearest_line_within(q.select("x", "y").distinct(), live(net_arc).select("arc_id", "the_geom"), r, ["x", "y"], "arc_id")
    if delivered is not None:
        own = live(delivered["ARC"]).select("batch_id", "arc_id", "the_geom")
        on_arc = _with_own(q, on_arc, spatial.nearest_line_within(q, own, r, ["x", "y"], "arc_id", on=["batch_id"]), "arc_id")
    missed = spatial.join_features(q, on_arc.select(*by), by, "left_anti")
    on_connec = _nearest_connec(missed, net_connec, r, (delivered or {}).get("CONNEC"))
    found = [
        best.select(*by, F.lit(kind).alias("exit_type"), F.col(key).alias("exit_id"), F.col("dist").alias("exit_dist"))
        for kind, key, best in (("ARC", "arc_id", on_arc), ("CONNEC", "connec_id", on_connec))
    ]
    return _union(found)


def link_end_check(
    stage_link: DataFrame,
    net_arc: DataFrame,
    net_connec: DataFrame,
    r: float = R_LINK,
    feats: DataFrame | None = None,
    delivered: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Exit of each link's last vertex: ``batch_id, id, exit_type, exit_id, exit_dist, level``.

    An arc in range wins over a closer connec.  Arcs and connecs in ``delivered`` count for links of their own ``batch_id``.
    """
    feats = features(stage_link) if feats is None else feats
    last = last_vertex("the_geom")
    ends = feats.select("batch_id", "id", last["x"].alias("x"), last["y"].alias("y"))
    exits = link_exits(ends, net_arc, net_connec, r, delivered)
    out = spatial.join_features(ends, exits, ["x", "y"] if delivered is None else ["batch_id", "x", "y"], "left")
    return out.select(
        "batch_id", "id", "exit_type", "exit_id", "exit_dist", F.when(F.col("exit_type").isNull(), F.lit(2)).cast("int").alias("level")
    )


def link_matches(staged: DataFrame, network: dict[str, DataFrame], feats: DataFrame, delivered: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Where each link starts and where it leaves to (see ``link_start_check`` and ``link_end_check``)."""
    starts = link_start_check(staged, network["net_connec"], R_LINK, feats, delivered)
    return starts, link_end_check(staged, network["net_arc"], network["net_connec"], R_LINK, feats, delivered)


# --- catalogs and domains ---------------------------------------------------


def catalog_check(feats: DataFrame, asset_catalog: DataFrame, t: StagedType) -> DataFrame:
    """Features whose catalog id is not an ``asset_catalog`` id of their type (null fails).

    The catalog is a fixed-size lookup; Spark broadcasts it after checking its size.
    """
    known = asset_catalog.filter(F.col("feature_type") == t.feature_type).select(F.col("id").alias(t.catalog_col)).distinct()
    bad = feats.join(known, t.catalog_col, "left_anti")
    return bad.select(
        F.lit(t.feature_type).alias("feature_type"), "batch_id", "id", F.col(t.catalog_col).alias("catalog_id"), F.lit(3).alias("level")
    )


_CODED_VALUES: "weakref.WeakKeyDictionary[DataFrame, dict[str, DataFrame]]" = weakref.WeakKeyDictionary()


def coded_values(feats: DataFrame, feature_type: str) -> DataFrame:
    """Features unpivoted to ``feature_type, batch_id, id, column_name, value`` over the coded columns they have.

    Values are text; integers print in plain decimal.  Nulls are kept, so
    profiles can count filled values.  The frame is built once per features
    frame, so the domain rule and the column profile of one plan share it.
    """
    built = _CODED_VALUES.setdefault(feats, {})
    if feature_type not in built:
        built[feature_type] = _coded_values(feats, feature_type)
    return built[feature_type]


def _coded_values(feats: DataFrame, feature_type: str) -> DataFrame:
    cols = [c for c in DOMAIN_COLUMNS if c in feats.columns]
    as_text = feats.select("batch_id", "id", *[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot(["batch_id", "id"], cols, "column_name", "value")
    return long.select(F.lit(feature_type).alias("feature_type"), "batch_id", "id", "column_name", "value")


def domain_columns(value_domain: DataFrame) -> DataFrame:
    """``feature_type, column_name`` that have a configured domain (possibly empty)."""
    return value_domain.select("feature_type", "column_name").distinct()


def domain_failures(values: DataFrame, value_domain: DataFrame) -> DataFrame:
    """Non-null coded values outside their configured domain.

    A column without domain rows passes; a domain holding only a null value
    fails every non-null value.
    """
    allowed = value_domain.filter(F.col("value").isNotNull()).select("feature_type", "column_name", "value").distinct()
    filled = values.filter(F.col("value").isNotNull())
    # Most values are allowed, so few are left for the second join.
    unknown = filled.join(allowed, ["feature_type", "column_name", "value"], "left_anti")
    return unknown.join(domain_columns(value_domain), ["feature_type", "column_name"], "left_semi")


def domain_check(feats_by_type: dict[str, DataFrame], value_domain: DataFrame) -> DataFrame:
    """Domain failures of every staged type: ``feature_type, batch_id, id, column_name, value, mandatory``."""
    values = _union([coded_values(df, ft) for ft, df in feats_by_type.items()])
    bad = domain_failures(values, value_domain)
    return bad.select(
        "feature_type", "batch_id", "id", "column_name", "value", F.col("column_name").isin(*MANDATORY_DOMAIN_COLUMNS).alias("mandatory")
    )


# --- all findings -----------------------------------------------------------


def findings_for_type(
    t: StagedType,
    staged: DataFrame,
    network: dict[str, DataFrame],
    asset_catalog: DataFrame | None,
    value_domain: DataFrame,
    rows: StoredRows | None = None,
    radii: Radii = Radii(),
    delivered: dict[str, DataFrame] | None = None,
    links: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Every finding of one staged table, ``feature_type, batch_id, id, rule, level``.

    ``rows`` are the table's ``checked_rows`` when the caller has them already;
    otherwise they are written here, so that no rule computes them again.
    ``delivered`` are features by type that the same deliveries have loaded before; each
    counts as live for its own delivery only.  ``links`` are the results of ``link_start_check``
    and ``link_end_check`` when the caller has them already.
    """
    ft = F.lit(t.feature_type).alias("feature_type")
    rows = checked_rows(staged, t) if rows is None else rows
    feats = rows.features
    parts = [_duplicates(rows.repeated, t.feature_type).select("feature_type", "batch_id", "id", F.lit("duplicate_key").alias("rule"), "level")]
    if t is NODE:
        parts.append(proximity(feats, network["net_node"], radii.node, "node").select(ft, "batch_id", "id", "rule", "level"))
    elif t is CONNEC:
        parts.append(proximity(feats, network["net_connec"], radii.connec, "connec").select(ft, "batch_id", "id", "rule", "level"))
    elif t is ARC:
        parts.append(arc_endpoint_check(staged, network["net_node"], radii.arc, feats, (delivered or {}).get("NODE")).select(ft, "batch_id", "id", "rule", "level"))
    elif t is LINK:
        starts, ends = links or link_matches(staged, network, feats, delivered)
        start, end = starts.filter(F.col("level") == 2), ends.filter(F.col("level") == 2)
        parts.append(start.select(ft, "batch_id", "id", F.lit("link_start_unmatched").alias("rule"), "level"))
        parts.append(end.select(ft, "batch_id", "id", F.lit("link_end_unmatched").alias("rule"), "level"))
    if t.catalog_col is not None and asset_catalog is not None:
        parts.append(catalog_check(feats, asset_catalog, t).select("feature_type", "batch_id", "id", F.lit("catalog_unknown").alias("rule"), "level"))
    dom = domain_failures(coded_values(feats, t.feature_type), value_domain)
    parts.append(
        dom.select(
            "feature_type",
            "batch_id",
            "id",
            F.concat(F.lit("domain:"), F.col("column_name")).alias("rule"),
            F.when(F.col("column_name").isin(*MANDATORY_DOMAIN_COLUMNS), F.lit(3)).cast("int").alias("level"),
        )
    )
    return _union([p.withColumn("level", F.col("level").cast("int")) for p in parts])


def staged_findings(
    staged: dict[str, DataFrame],
    network: dict[str, DataFrame],
    asset_catalog: DataFrame,
    value_domain: DataFrame,
    rows: dict[str, StoredRows] | None = None,
    radii: Radii = Radii(),
    delivered: dict[str, DataFrame] | None = None,
    links: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Findings of every staged table given in ``staged`` (keyed by feature type)."""
    rows = rows or {}
    frames = [
        findings_for_type(t, staged[t.feature_type], network, asset_catalog, value_domain, rows.get(t.feature_type), radii, delivered, links)
        for t in STAGED_TYPES
        if t.feature_type in staged
    ]
    return _union(frames)
