"""Jobs whose result is a written table: layer export and per-batch findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrant.operators import checks
from hydrant.plans.context import Tables
from hydrant.session import fresh_folder
from hydrant.sources import sinks


def export_raw_layer(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the staged arc layer unchanged as its own table and return it read back.

    Without a ``target`` the table goes to a new folder under the session's
    checkpoint directory.
    """
    target = target or fresh_folder(spark, "stage_arc_export")
    sinks.export_layer(Tables(spark, folder)["stage_arc"], target)
    return spark.read.parquet(target)


def write_findings(spark: SparkSession, folder: str, target: str) -> None:
    """Write every staged finding to ``target``, partitioned by batch, replacing each checked batch.

    Batches without findings have their old partition cleared, so after any
    mix of runs and restarts the table holds exactly one current copy.
    """
    t = Tables(spark, folder)
    found = checks.staged_findings(t.staged, t.network, t["asset_catalog"], t["value_domain"])
    scope = t.staged["NODE"].select("batch_id")
    for ft in ("ARC", "CONNEC", "LINK"):
        scope = scope.unionByName(t.staged[ft].select("batch_id"))
    sinks.replace_batches(found, target, scope.distinct())


def replace_staged_batch(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The findings table as read back after writing it per batch (see ``write_findings``)."""
    target = target or fresh_folder(spark, "findings")
    write_findings(spark, folder, target)
    return sinks.read_batches(spark, target).select(*checks.FINDING_COLUMNS)
