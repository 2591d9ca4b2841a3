"""Staging raw GeoPackage features delivered as per-field text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrant.operators import raw
from hydrant.plans.context import Tables


def conform_raw_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw features bound by field name to typed staging columns."""
    return raw.conform_features(Tables(spark, folder)["raw_feature_field"])


def raw_value_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that do not convert to their staging type, and fields staging does not know."""
    return raw.value_findings(Tables(spark, folder)["raw_feature_field"])


def pack_feature_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """All raw fields of each feature packed into one text map."""
    return raw.pack_attributes(Tables(spark, folder)["raw_feature_field"])


def stage_wkt_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Point geometry parsed from the WKT text of each raw feature."""
    return raw.stage_wkt(Tables(spark, folder)["raw_feature_field"])
