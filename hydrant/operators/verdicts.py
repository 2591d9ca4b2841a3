"""Folding findings into row verdicts, per-batch counts, gates and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hydrant.functions.geometry import geojson_geometry, point_as_line
from hydrant.operators.checks import DOMAIN_COLUMNS, coded_values, domain_columns
from hydrant.operators.features import STAGED_TYPES, StoredRows, features

# Report rules of each feature type, in report order, with the level a rule
# reports when it finds something.
RULES = {
    "NODE": (("duplicate_key", 3), ("node_near_staged", 2), ("node_near_network", 2), ("catalog_unknown", 3)),
    "ARC": (("duplicate_key", 3), ("arc_start_unmatched", 2), ("arc_end_unmatched", 2), ("catalog_unknown", 3)),
    "CONNEC": (("duplicate_key", 3), ("connec_near_staged", 2), ("connec_near_network", 2), ("catalog_unknown", 3)),
    "LINK": (("duplicate_key", 3), ("link_start_unmatched", 2), ("link_end_unmatched", 2)),
}
DOMAIN_RULES = (("domain_mandatory", 3), ("domain_optional", 2))

#: All rules that findings name, sorted as verdicts list them.
FINDING_RULES = sorted({rule for rules in RULES.values() for rule, _ in rules} | {f"domain:{c}" for c in DOMAIN_COLUMNS})


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_list(spark: SparkSession) -> DataFrame:
    """The fixed rule catalogue ``feature_type, rule, rule_order, rule_level``."""
    rows = []
    for ft, rules in RULES.items():
        for order, (rule, level) in enumerate(rules + DOMAIN_RULES):
            rows.append((ft, rule, order, level))
    return spark.createDataFrame(rows, "feature_type string, rule string, rule_order int, rule_level int")


def staged_keys(staged: dict[str, DataFrame]) -> DataFrame:
    """``feature_type, batch_id, id`` of every staged row; ``row_verdicts`` counts repeats once."""
    return _union([df.select(F.lit(ft).alias("feature_type"), "batch_id", "id") for ft, df in staged.items()])


def staged_batches(staged: dict[str, DataFrame]) -> DataFrame:
    return _union([df.select(F.lit(ft).alias("feature_type"), "batch_id").distinct() for ft, df in staged.items()])


def row_verdicts(keys: DataFrame, findings: DataFrame) -> DataFrame:
    """One verdict per distinct staged key: ``feature_type, batch_id, id, log_level, rules, n_findings``.

    ``log_level`` is 3 for any critical finding, else 2 for any warning, else
    3 when only optional domain findings exist, else null.  ``rules`` is the
    sorted distinct rule list.  A null id is one key per batch and table.

    Keys and findings are grouped together, with a bit for each rule: all
    values then have a fixed width, so that nothing is joined or sorted.
    """
    key = ["feature_type", "batch_id", "id"]
    unknown = F.raise_error(F.concat(F.lit("unknown rule: "), F.col("rule"))).cast("long")
    bit = reduce(lambda rest, k: F.when(F.col("rule") == FINDING_RULES[k], F.lit(1 << k).cast("long")).otherwise(rest), range(len(FINDING_RULES)), unknown)
    found = findings.where("batch_id is not null").select(*key, F.col("level").cast("int").alias("_level"), bit.alias("_bit"), F.lit(False).alias("_staged"))
    rows = keys.select(*key, F.lit(None).cast("int").alias("_level"), F.lit(None).cast("long").alias("_bit"), F.lit(True).alias("_staged"))
    grouped = rows.unionByName(found).groupBy(*key).agg(F.max("_level").alias("_max"), F.bit_or("_bit").alias("_bits"), F.count("_bit").alias("_n"), F.max("_staged").alias("_staged"))
    names = [F.when(F.col("_bits").bitwiseAND(F.lit(1 << k).cast("long")) != 0, F.lit(rule)) for k, rule in enumerate(FINDING_RULES)]
    return grouped.where("_staged").select(
        *key,
        F.when(F.col("_n") > 0, F.coalesce(F.col("_max"), F.lit(3))).cast("int").alias("log_level"),
        F.array_compact(F.array(*names)).alias("rules"),
        F.col("_n").alias("n_findings"),
    )


def rule_counts(spark: SparkSession, batches: DataFrame, findings: DataFrame) -> DataFrame:
    """Failing features per batch and rule: ``feature_type, batch_id, rule, n, level``.

    Domain findings are grouped as ``domain_mandatory`` and ``domain_optional``.
    ``n`` counts distinct ids (a null id counts once); ``level`` is the
    rule's level when ``n > 0``, else 1 (an info line).  The rule list is a
    fixed lookup joined on ``feature_type``.
    """
    grouped_rule = (
        F.when(F.col("rule").startswith("domain:") & (F.col("level") == 3), F.lit("domain_mandatory"))
        .when(F.col("rule").startswith("domain:"), F.lit("domain_optional"))
        .otherwise(F.col("rule"))
    )
    hit = findings.select("feature_type", "batch_id", grouped_rule.alias("rule"), "id").distinct()
    counts = hit.groupBy("feature_type", "batch_id", "rule").agg(F.count(F.lit(1)).alias("_n"))
    base = batches.join(F.broadcast(rule_list(spark)), "feature_type")
    out = base.join(counts, ["feature_type", "batch_id", "rule"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select(
        "feature_type",
        "batch_id",
        "rule",
        n.alias("n"),
        F.when(n > 0, F.col("rule_level")).otherwise(F.lit(1)).cast("int").alias("level"),
        "rule_order",
    )


def column_profile(spark: SparkSession, staged: dict[str, DataFrame], value_domain: DataFrame, feats: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per batch and domain column: ``n_filled``, ``n_bad``, ``status`` and ``level``.

    Rows exist for every batch of the table and every coded column the table
    has and a domain covers; ``status`` is ``empty``, ``match`` or
    ``mismatch`` (level 2), the others level 1.  Values of all tables are
    unpivoted into one frame and flagged by a left join to the allowed
    values (a small lookup), so the only shuffle of the values is the final
    aggregate.
    """
    present = spark.createDataFrame(
        [(ft, c) for ft, df in staged.items() for c in DOMAIN_COLUMNS if c in df.columns], "feature_type string, column_name string"
    )
    doms = domain_columns(value_domain).join(F.broadcast(present), ["feature_type", "column_name"], "left_semi")
    allowed = value_domain.filter(F.col("value").isNotNull()).select("feature_type", "column_name", "value").distinct().withColumn("_ok", F.lit(True))
    values = _union([coded_values(features(df) if not feats or ft not in feats else feats[ft], ft) for ft, df in staged.items()])
    per_col = (
        values.join(doms, ["feature_type", "column_name"], "left_semi")
        .join(allowed, ["feature_type", "column_name", "value"], "left")
        .groupBy("feature_type", "batch_id", "column_name")
        .agg(F.count("value").alias("_filled"), F.count_if(F.col("value").isNotNull() & F.col("_ok").isNull()).alias("_nbad"))
    )
    batches = _union([df.select(F.lit(ft).alias("feature_type"), "batch_id").distinct() for ft, df in staged.items()])
    out = batches.join(doms, "feature_type").join(per_col, ["feature_type", "batch_id", "column_name"], "left")
    filled = F.coalesce(F.col("_filled"), F.lit(0)).cast("long")
    nbad = F.coalesce(F.col("_nbad"), F.lit(0)).cast("long")
    status = F.when(filled == 0, F.lit("empty")).when(nbad == 0, F.lit("match")).otherwise(F.lit("mismatch"))
    return out.select(
        "feature_type",
        "batch_id",
        "column_name",
        filled.alias("n_filled"),
        nbad.alias("n_bad"),
        status.alias("status"),
        F.when(status == "mismatch", F.lit(2)).otherwise(F.lit(1)).cast("int").alias("level"),
    )


def quality_gate(verdicts: DataFrame) -> DataFrame:
    """Per feature type and batch: counts of critical and warning rows and the load decision.

    ``passed`` (topology control off) needs no critical row, and for links no
    warning either, since a link that reaches nothing cannot be loaded.
    ``passed_topocontrol`` needs neither.
    """
    g = verdicts.groupBy("feature_type", "batch_id").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if(F.col("log_level") == 3).alias("n_critical"),
        F.count_if(F.col("log_level") == 2).alias("n_warning"),
    )
    clean = (F.col("n_critical") == 0) & (F.col("n_warning") == 0)
    passed = F.when(F.col("feature_type") == "LINK", clean).otherwise(F.col("n_critical") == 0)
    return g.select(
        "feature_type",
        "batch_id",
        F.col("n_features").cast("long"),
        F.col("n_critical").cast("long"),
        F.col("n_warning").cast("long"),
        passed.alias("passed"),
        clean.alias("passed_topocontrol"),
    )


def audit_report(counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Ordered report lines per feature type and batch.

    Lines sort by level descending, then rule lines (in rule order) before
    column lines (by column name).  ``message`` is human-readable text.
    """
    rule_lines = counts.select(
        "feature_type",
        "batch_id",
        "level",
        "rule",
        F.lit(None).cast("string").alias("column_name"),
        "n",
        F.lit(0).alias("_src"),
        F.col("rule_order").alias("_ord"),
    )
    col_lines = profile.select(
        "feature_type",
        "batch_id",
        "level",
        F.lit("domain_column").alias("rule"),
        "column_name",
        F.col("n_bad").alias("n"),
        F.lit(1).alias("_src"),
        F.lit(0).alias("_ord"),
    )
    lines = rule_lines.unionByName(col_lines)
    w = Window.partitionBy("feature_type", "batch_id").orderBy(F.desc("level"), "_src", "_ord", "column_name")
    severity = F.when(F.col("level") == 3, "CRITICAL").when(F.col("level") == 2, "WARNING").otherwise("INFO")
    message = F.when(F.col("column_name").isNull(), F.format_string("%s: %s %d", severity, F.col("rule"), F.col("n"))).otherwise(
        F.format_string("%s: column %s has %d values outside its domain", severity, F.col("column_name"), F.col("n"))
    )
    return lines.select(
        "feature_type",
        "batch_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("level").cast("int"),
        "rule",
        "column_name",
        F.col("n").cast("long"),
        message.alias("message"),
    )


def flagged_features(staged: dict[str, StoredRows], verdicts: DataFrame) -> DataFrame:
    """Distinct staged rows whose verdict is above info, with geometry as a vertex list."""
    bad = verdicts.filter((F.col("log_level") > 1) & F.col("id").isNotNull()).select("feature_type", "batch_id", "id", "log_level", "rules")
    frames = []
    for t in STAGED_TYPES:
        if t.feature_type not in staged:
            continue
        df = staged[t.feature_type].distinct
        geom = point_as_line("the_geom") if t.is_point else F.col("the_geom")
        cat = F.col(t.catalog_col) if t.catalog_col else F.lit(None).cast("string")
        rows = df.select(F.lit(t.feature_type).alias("feature_type"), "batch_id", "id", cat.alias("catalog_id"), geom.alias("the_geom"))
        frames.append(rows)
    rows = _union(frames)
    out = rows.join(bad, ["feature_type", "batch_id", "id"])
    return out.select("feature_type", "batch_id", "id", "catalog_id", "log_level", "rules", "the_geom")


def flagged_geojson(flagged: DataFrame) -> DataFrame:
    """One GeoJSON Feature per flagged row, nulls kept as properties."""
    props = F.to_json(
        F.struct("feature_type", "batch_id", "id", "catalog_id", "log_level", "rules"),
        {"ignoreNullFields": "false"},
    )
    geometry = geojson_geometry("the_geom", F.col("feature_type").isin("NODE", "CONNEC"))
    text = F.concat(F.lit('{"type":"Feature","geometry":'), geometry, F.lit(',"properties":'), props, F.lit("}"))
    return flagged.select("feature_type", "batch_id", "id", text.alias("geojson"))

