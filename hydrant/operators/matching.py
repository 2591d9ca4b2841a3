"""Spatial matching of staged points against each other and the network, and delivery profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrant.functions.geometry import first_vertex, last_vertex
from hydrant.operators import checks, spatial
from hydrant.operators.features import distinct_rows, live


def staged_points(staged: DataFrame, keep_null_ids: bool = True) -> DataFrame:
    """Distinct ``batch_id, id, x, y`` of a point table's rows with a geometry."""
    pts = staged.select("batch_id", "id", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    pts = pts.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    if not keep_null_ids:
        pts = pts.filter(F.col("id").isNotNull())
    return pts.distinct()


def point_pairs(points: DataFrame, r: float) -> DataFrame:
    """Unordered pairs of different ids of one batch with points within ``r``: ``batch_id, id_a, id_b, dist``.

    Distinct coordinates are paired first and then expanded to ids, so copies
    of a point never multiply the distance join; ``dist`` is the smallest
    distance between the two ids' points.
    """
    coords = points.select("batch_id", "x", "y").distinct()
    targets = coords.select("batch_id", F.col("x").alias("ox"), F.col("y").alias("oy"))
    coord_pairs = spatial.pairs_within(coords, targets, r, on=["batch_id"])
    a = points.select("batch_id", "x", "y", F.col("id").alias("id_a"))
    b = points.select("batch_id", F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("id").alias("id_b"))
    expanded = coord_pairs.join(a, ["batch_id", "x", "y"]).join(b, ["batch_id", "ox", "oy"]).filter(F.col("id_a") < F.col("id_b"))
    return expanded.groupBy("batch_id", "id_a", "id_b").agg(F.min("dist").alias("dist"))


def near_counts(points: DataFrame, network: DataFrame, r: float) -> DataFrame:
    """Each point with ``near`` (a network point within ``r``) and ``n_near`` (how many)."""
    net = network.select(F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    groups = spatial.coordinate_groups(net, "x", "y", None)
    coords = points.select("x", "y").distinct()
    counts = spatial.pairs_within(coords, groups, r).groupBy("x", "y").agg(F.sum("on").alias("_n"))
    out = points.join(counts, ["x", "y"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select("batch_id", "id", "x", "y", (n > 0).alias("near"), n.alias("n_near"))


def nearest_node(points: DataFrame, net_node: DataFrame, r: float) -> DataFrame:
    """Each point with the nearest live node within ``r`` (lowest id on ties) and its distance."""
    nodes = live(net_node).select("node_id", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    best = checks.nearest_point_id(points, nodes, "node_id", r)
    return points.join(best, ["x", "y"], "left").select("batch_id", "id", "x", "y", "node_id", "dist")


def nearest_arc(points: DataFrame, net_arc: DataFrame, r: float) -> DataFrame:
    """Each point with the nearest live arc within ``r``, measured to the polyline."""
    coords = points.select("x", "y").distinct()
    best = spatial.nearest_line_within(coords, live(net_arc).select("arc_id", "the_geom"), r, ["x", "y"], "arc_id")
    return points.join(best, ["x", "y"], "left").select("batch_id", "id", "x", "y", "arc_id", "dist")


def free_positions(points: DataFrame, net_node: DataFrame) -> DataFrame:
    """Points whose exact coordinates no network node (any state) occupies."""
    taken = net_node.select(F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y")).filter(F.col("x").isNotNull()).distinct()
    return points.join(taken, ["x", "y"], "left_anti").select("batch_id", "id", "x", "y")


def state_context(staged: dict[str, DataFrame], value_state_type: DataFrame) -> DataFrame:
    """Each staged ``(feature_type, batch_id, id, state, state_type)`` with the state its type implies."""
    frames = [
        distinct_rows(df.select("batch_id", "id", "state", "state_type")).select(F.lit(ft).alias("feature_type"), "batch_id", "id", "state", "state_type")
        for ft, df in staged.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b), frames).distinct()
    types = value_state_type.select(F.col("id").alias("state_type"), F.col("state").cast("smallint").alias("state_of_type"))
    out = rows.join(types, "state_type", "left")
    agrees = F.when(F.col("state").isNotNull() & F.col("state_of_type").isNotNull(), F.col("state") == F.col("state_of_type"))
    return out.select(
        "feature_type", "batch_id", "id", "state", "state_type", "state_of_type", agrees.alias("agrees"), (F.col("state_of_type") == 2).alias("is_planned")
    )


def endpoint_rows(stage_arc: DataFrame) -> DataFrame:
    """Distinct first and last vertices of staged arcs: ``batch_id, id, line_end, x, y``."""
    rows = stage_arc.filter(F.col("the_geom").isNotNull() & (F.size("the_geom") > 0)).select("batch_id", "id", "the_geom")
    first, last = first_vertex("the_geom"), last_vertex("the_geom")
    ends = F.array(
        F.struct(F.lit("start").alias("line_end"), first["x"].alias("x"), first["y"].alias("y")),
        F.struct(F.lit("end").alias("line_end"), last["x"].alias("x"), last["y"].alias("y")),
    )
    return rows.select("batch_id", "id", F.inline(ends)).distinct()


def delivery_summary(staged: dict[str, DataFrame]) -> DataFrame:
    """Per batch: rows per staged table, exact repeats, null ids and the capture time span.

    Each table is reduced to per-batch counts with partial aggregates before
    the tables are combined, so no full rows cross the final shuffle.
    """
    names = {"NODE": "n_nodes", "ARC": "n_arcs", "CONNEC": "n_connecs", "LINK": "n_links"}
    frames = []
    for ft, df in staged.items():
        timed = "tstamp" in df.columns and ft != "LINK"
        counts = df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("id").isNull()).alias("n_null_id"),
            (F.min("tstamp") if timed else F.lit(None).cast("timestamp_ntz")).alias("first_tstamp"),
            (F.max("tstamp") if timed else F.lit(None).cast("timestamp_ntz")).alias("last_tstamp"),
        )
        distinct_per_batch = distinct_rows(df).groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct"))
        per = counts.join(distinct_per_batch, "batch_id")
        frames.append(
            per.select(
                "batch_id",
                *[(F.col("_rows") if n == names[ft] else F.lit(0)).cast("long").alias(n) for n in names.values()],
                (F.col("_rows") - F.col("_distinct")).cast("long").alias("n_repeated"),
                F.col("n_null_id").cast("long"),
                "first_tstamp",
                "last_tstamp",
            )
        )
    allb = reduce(lambda a, b: a.unionByName(b), frames)
    return allb.groupBy("batch_id").agg(
        *[F.sum(n).cast("long").alias(n) for n in names.values()],
        F.sum("n_repeated").cast("long").alias("n_repeated"),
        F.sum("n_null_id").cast("long").alias("n_null_id"),
        F.min("first_tstamp").alias("first_tstamp"),
        F.max("last_tstamp").alias("last_tstamp"),
    )
