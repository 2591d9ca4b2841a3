"""Spatial matching and profiling queries over staged deliveries and the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrant.operators import matching
from hydrant.plans.context import Tables

# Radii in map units.
R_PAIR = 0.1
R_CONNEC_NEAR = 0.1
R_NODE_NEAREST = 0.5
R_SERVICE_ARC = 15.0


def staged_node_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of staged nodes of one delivery within 0.1 of each other."""
    pts = matching.staged_points(Tables(spark, folder)["stage_node"], keep_null_ids=False)
    return matching.point_pairs(pts, R_PAIR)


def connecs_near_network(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staged connec point has an existing connec within 0.1, and how many."""
    t = Tables(spark, folder)
    return matching.near_counts(matching.staged_points(t["stage_connec"]), t["net_connec"], R_CONNEC_NEAR)


def nearest_live_node(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest live node within 0.5 of each staged node point."""
    t = Tables(spark, folder)
    return matching.nearest_node(matching.staged_points(t["stage_node"]), t["net_node"], R_NODE_NEAREST)


def nearest_service_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest live pipe within 15 m of each staged connec point, measured to the polyline."""
    t = Tables(spark, folder)
    return matching.nearest_arc(matching.staged_points(t["stage_connec"]), t["net_arc"], R_SERVICE_ARC)


def exclude_same_position(spark: SparkSession, folder: str) -> DataFrame:
    """Staged node points whose exact position no existing node occupies."""
    t = Tables(spark, folder)
    return matching.free_positions(matching.staged_points(t["stage_node"]), t["net_node"])


def attach_state_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged feature's state as implied by its state type, and whether the delivered state agrees."""
    t = Tables(spark, folder)
    staged = {k: v for k, v in t.staged.items() if k != "LINK"}
    return matching.state_context(staged, t["value_state_type"])


def line_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last vertex of every staged arc."""
    return matching.endpoint_rows(Tables(spark, folder)["stage_arc"])


def batch_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows per type, exact repeats, null ids and capture time span."""
    return matching.delivery_summary(Tables(spark, folder).staged)
