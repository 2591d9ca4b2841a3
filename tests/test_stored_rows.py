"""Checks and loads compare whole staged rows once, and tell repeats from rows that differ in any column."""

from __future__ import annotations

import pytest

from hydrant.operators import features
from hydrant.operators.features import distinct_by_key, distinct_parts, distinct_rows, stored_rows
from hydrant.plans import feature_checks, insights

ROWS = "batch_id string, id string, a string, b string, c int"


def _staged(spark):
    rows = [
        ("b1", "once", "x", None, 1),
        ("b1", "copied", "x", "y", 1),
        ("b1", "copied", "x", "y", 1),
        ("b1", "moved", "x", None, None),
        ("b1", "moved", None, "x", None),  # the same value in another column
        ("b1", None, "x", "y", 1),
        ("b1", None, "x", "y", 1),
        ("b2", "copied", "x", "y", 2),
    ]
    return spark.createDataFrame(rows, ROWS)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rows_that_differ_outside_the_columns_stay_apart(spark):
    staged = _staged(spark)
    want = _sorted(distinct_rows(staged).select("batch_id", "id"))
    assert _sorted(distinct_parts(staged, ["batch_id", "id"])) == want


def test_distinct_by_key_equals_distinct_rows(spark):
    staged = _staged(spark)
    assert _sorted(distinct_by_key(staged)) == _sorted(distinct_rows(staged))


def test_stored_rows_tell_features_from_repeated_keys(spark):
    rows = stored_rows(_staged(spark), ["batch_id", "id", "c"])
    assert _sorted(rows.repeated) == [("b1", "moved", 2), ("b1", None, 1)]
    assert _sorted(rows.features) == [("b1", "copied", 1), ("b1", "once", 1), ("b2", "copied", 2)]
    assert "Join" not in rows.features._jdf.queryExecution().executedPlan().toString()  # every rule reads them


def test_only_rows_that_share_their_id_are_compared(spark, monkeypatch):
    compared, compare = [], features.distinct_parts
    monkeypatch.setattr(features, "distinct_parts", lambda rows, columns: compared.append(rows.count()) or compare(rows, columns))
    rows = stored_rows(_staged(spark), ["batch_id", "id", "c"])
    assert compared == [6] and _sorted(rows.distinct) == _sorted(distinct_rows(_staged(spark)).select("batch_id", "id", "c"))


@pytest.mark.parametrize("query", ["rule_counts", "export_flagged_geojson", "check_connec_batch", "row_verdicts", "quality_gate", "staged_findings"])
def test_whole_rows_are_compared_once(spark, sf0001, query):
    plan = getattr(feature_checks, query)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" not in plan


def test_radius_report_compares_whole_rows_once(spark, sf0001):
    assert "xxhash64" not in insights.flagged_by_radius(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
