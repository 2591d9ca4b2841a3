"""Reading the network, staging and lookup tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

NETWORK_TABLES = ("net_node", "net_arc", "net_connec")
STAGED_TABLES = ("stage_node", "stage_arc", "stage_connec", "stage_link")
LOOKUP_TABLES = ("asset_catalog", "value_domain", "value_state_type")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(folder, name))
