"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "hydrant", **settings: str) -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution is on, so shuffles are coalesced, skewed join
    partitions are split and small join sides become broadcasts at run time
    only after their real size is known.  The number of shuffle partitions is
    the cluster's own setting unless given.  More settings are passed by name
    with ``__`` for a dot (``spark__checkpoint__dir="..."``).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for name, value in settings.items():
        builder = builder.config(name.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, or the session's checkpoint folder.

    Every executor must reach it, so none is made up when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext._jsc.sc()
    if not root and context.getCheckpointDir().isDefined():
        root = context.getCheckpointDir().get()
    if not root:
        raise ValueError("This job keeps intermediate tables in a folder that all executors share: set spark.checkpoint.dir when the session is built.")
    if not context.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one run's outputs; Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back: lineage ends at the written table."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
