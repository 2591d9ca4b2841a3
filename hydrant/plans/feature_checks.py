"""Checking staged deliveries of nodes, arcs, connecs and links.

Every function takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.  ``check_batches`` is the
end-to-end job that also writes findings, reports and GeoJSON per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrant.operators import checks, verdicts
from hydrant.operators.features import BY_NAME, select_batch
from hydrant.plans.context import Tables
from hydrant.session import checkpoint_root, stored


def _findings(t: Tables, types: tuple[str, ...] | None = None) -> DataFrame:
    staged = t.staged if types is None else {k: v for k, v in t.staged.items() if k in types}
    rows = {ft: t.stored_rows(ft) for ft in staged}
    return t.memo(("findings", types), lambda: checks.staged_findings(staged, t.network, t["asset_catalog"], t["value_domain"], rows))


def _verdicts(t: Tables, types: tuple[str, ...] | None = None) -> DataFrame:
    staged = t.staged if types is None else {k: v for k, v in t.staged.items() if k in types}
    return verdicts.row_verdicts(verdicts.staged_keys(staged), _findings(t, types))


# --- single rules -----------------------------------------------------------


def duplicate_staged_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated supplier ids inside one delivery, over all staged tables."""
    return checks.duplicate_staged_keys(Tables(spark, folder).staged)


def node_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Staged nodes within 0.1 of another staged node of the delivery or of a live network node."""
    t = Tables(spark, folder)
    return checks.node_proximity(t["stage_node"], t["net_node"])


def connec_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Staged connecs within 0.1 of another staged connec of the delivery or of a live network connec."""
    t = Tables(spark, folder)
    return checks.connec_proximity(t["stage_connec"], t["net_connec"])


def arc_endpoint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged arc ends with no live network node within 0.5."""
    t = Tables(spark, folder)
    return checks.arc_endpoint_check(t["stage_arc"], t["net_node"])


def link_start_check(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest live connec to each staged link's first vertex, within 0.1."""
    t = Tables(spark, folder)
    return checks.link_start_check(t["stage_link"], t["net_connec"])


def link_end_check(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest live arc (else connec) to each staged link's last vertex, within 0.1."""
    t = Tables(spark, folder)
    return checks.link_end_check(t["stage_link"], t["net_arc"], t["net_connec"])


def catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged nodes, arcs and connecs whose catalog id is unknown for their type."""
    t = Tables(spark, folder)
    frames = [checks.catalog_check(t.features[ft], t["asset_catalog"], BY_NAME[ft]) for ft in ("NODE", "ARC", "CONNEC")]
    return checks._union(frames)


def domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Coded values of staged features outside their configured domain."""
    t = Tables(spark, folder)
    return checks.domain_check(t.features, t["value_domain"])


def staged_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding of the feature checks over all staged tables."""
    return _findings(Tables(spark, folder))


# --- verdicts and reports ---------------------------------------------------


def row_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per staged key over all four staged tables."""
    return _verdicts(Tables(spark, folder))


def _check_one(spark: SparkSession, folder: str, ft: str) -> DataFrame:
    v = _verdicts(Tables(spark, folder), (ft,))
    return v.select("batch_id", "id", "log_level", "rules")


def check_node_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per staged node: duplicates, proximity (0.1), catalog and domains."""
    return _check_one(spark, folder, "NODE")


def check_arc_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per staged arc: duplicates, end nodes (0.5), catalog and domains."""
    return _check_one(spark, folder, "ARC")


def check_connec_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per staged connec: duplicates, proximity (0.1), catalog and domains."""
    return _check_one(spark, folder, "CONNEC")


def check_link_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per staged link: duplicates, start connec, exit and domains."""
    return _check_one(spark, folder, "LINK")


def rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failing features per delivery and rule, with info lines for rules that find nothing."""
    t = Tables(spark, folder)
    return verdicts.rule_counts(spark, verdicts.staged_batches(t.staged), _findings(t)).drop("rule_order")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and domain column: empty, all matching or mismatching."""
    t = Tables(spark, folder)
    return verdicts.column_profile(spark, t.staged, t["value_domain"], t.features)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and feature type: whether the batch may be loaded."""
    return verdicts.quality_gate(_verdicts(Tables(spark, folder)))


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered check report of each delivery and feature type."""
    t = Tables(spark, folder)
    t.features.store()
    counts = verdicts.rule_counts(spark, verdicts.staged_batches(t.staged), stored(_findings(t), "findings"))
    profile = verdicts.column_profile(spark, t.staged, t["value_domain"], t.features)
    return verdicts.audit_report(counts, profile).drop("message")


def flagged_features(spark: SparkSession, folder: str) -> DataFrame:
    """Staged features with a verdict above info, with their geometry."""
    t = Tables(spark, folder)
    return verdicts.flagged_features({ft: t.stored_rows(ft) for ft in t.staged}, _verdicts(t))


def export_flagged_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged staged features as GeoJSON Feature text, one per row."""
    t = Tables(spark, folder)
    return verdicts.flagged_geojson(verdicts.flagged_features({ft: t.stored_rows(ft) for ft in t.staged}, _verdicts(t)))


def check_batches(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    types: tuple[str, ...] | None = None,
    batch_id: str | None = None,
    radii: checks.Radii = checks.Radii(),
) -> dict[str, str]:
    """The feature check job: validate, then write findings, verdicts, report and GeoJSON per batch.

    Every output is partitioned by feature type and ``batch_id`` and written
    with per-batch replacement, so rerunning a batch replaces its earlier
    results and leaves other batches and types alone.  Features and findings are stored once and reused by every
    output instead of being recomputed.  ``batch_id`` checks one delivery alone;
    ``radii`` are the project's search distances.
    """
    from hydrant.sources import sinks

    checkpoint_root(spark)
    t = Tables(spark, folder)
    staged = t.staged if types is None else {k: v for k, v in t.staged.items() if k in types}
    if batch_id is not None:
        staged = {k: select_batch(v, batch_id) for k, v in staged.items()}
    rows = {ft: checks.checked_rows(df, BY_NAME[ft]) for ft, df in staged.items()}
    feats = {ft: r.features for ft, r in rows.items()}
    found = checks.staged_findings(staged, t.network, t["asset_catalog"], t["value_domain"], rows, radii).checkpoint()
    keys = verdicts.staged_keys(staged)
    verdict = verdicts.row_verdicts(keys, found).checkpoint()
    batches = verdicts.staged_batches(staged)
    report = verdicts.audit_report(verdicts.rule_counts(spark, batches, found), verdicts.column_profile(spark, staged, t["value_domain"], feats))
    flagged = verdicts.flagged_geojson(verdicts.flagged_features(rows, verdict))
    scope = batches.select("feature_type", "batch_id").distinct()
    paths = {name: f"{out_dir}/{name}" for name in ("findings", "verdicts", "report", "geojson")}
    sinks.replace_batches(found, paths["findings"], scope)
    sinks.replace_batches(verdict, paths["verdicts"], scope)
    sinks.replace_batches(report, paths["report"], scope)
    sinks.write_geojson_by_batch(flagged, paths["geojson"], scope)
    return paths

