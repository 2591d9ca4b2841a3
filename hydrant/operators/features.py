"""Staged and network feature sets shared by the checks.

Staged tables are raw deliveries: rows can be exact repeats, and a supplier id
can be null or repeat with different content.  The checks work on *features*:
distinct rows whose id is non-null and held by no other distinct row of the
same batch.  The remaining rows are reported by the duplicate-key rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import stored
from hydrant.sources.tables import read_table


@dataclass(frozen=True)
class StagedType:
    """How one staged feature type is stored."""

    feature_type: str
    table: str
    catalog_col: str | None
    is_point: bool
    network_table: str | None
    network_id: str | None


NODE = StagedType("NODE", "stage_node", "nodecat_id", True, "net_node", "node_id")
ARC = StagedType("ARC", "stage_arc", "arccat_id", False, "net_arc", "arc_id")
CONNEC = StagedType("CONNEC", "stage_connec", "connecat_id", True, "net_connec", "connec_id")
LINK = StagedType("LINK", "stage_link", None, False, None, None)

STAGED_TYPES = (NODE, ARC, CONNEC, LINK)
BY_NAME = {t.feature_type: t for t in STAGED_TYPES}

# States counted as part of the live network by topology checks.
LIVE_STATES = (1, 2)


def live(df: DataFrame) -> DataFrame:
    """Rows in service or planned (state 1 or 2)."""
    return df.filter(F.col("state").isin(*LIVE_STATES))


def select_batch(df: DataFrame, batch_id: str) -> DataFrame:
    """One delivery's rows of a shared, batch-partitioned table (prunes partitions when stored by batch)."""
    return df.filter(F.col("batch_id") == F.lit(batch_id))


def distinct_rows(staged: DataFrame) -> DataFrame:
    """Exact repeats counted once.  Map-side partial aggregation folds copies before the shuffle."""
    return staged.dropDuplicates()


def _held_once(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose id no other row of their batch has, and all others, null ids among them."""
    shared = staged.groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1 or id is null")
    shared = stored(shared.select(F.col("batch_id").alias("_b"), F.col("id").alias("_id")), "shared-keys")
    same = (F.col("batch_id") == F.col("_b")) & F.col("id").eqNullSafe(F.col("_id"))
    return staged.join(shared, same, "left_anti"), staged.join(shared, same, "left_semi")


def distinct_by_key(staged: DataFrame) -> DataFrame:
    """``distinct_rows``, in which only rows whose ``batch_id, id`` occurs more than once are compared and shuffled whole."""
    single, others = _held_once(staged)
    return single.unionByName(distinct_rows(others))


def distinct_parts(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each distinct row, so that the rest of a wide row is not shuffled.

    Rows that agree in ``columns`` but differ elsewhere stay apart: two 64-bit
    hashes of the other columns, with their nulls, stand in for these.
    """
    rest = [c for c in staged.columns if c not in columns]
    if not rest:
        return distinct_rows(staged)
    # Hashed as one struct: with an argument for each column, the code of a wide table gets too long for the JVM to compile.
    nulls, values = F.array(*[F.col(c).isNull() for c in rest]), F.struct(*rest)
    hashes = [F.xxhash64(nulls, values).alias("_rest"), F.xxhash64(F.lit(1), values, nulls).alias("_rest2")]
    return distinct_rows(staged.select(*columns, *hashes)).drop("_rest", "_rest2")


def unique_keys(distinct: DataFrame) -> DataFrame:
    """``(batch_id, id)`` of non-null ids held by exactly one distinct row of their batch."""
    return (
        distinct.filter(F.col("id").isNotNull())
        .groupBy("batch_id", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


def features(staged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The checkable features of a staged table (see module docstring), with all columns or those given."""
    d = distinct_rows(staged) if columns is None else distinct_parts(staged, columns)
    return d.join(unique_keys(d), ["batch_id", "id"], "left_semi")


def repeated_keys(distinct: DataFrame) -> DataFrame:
    """``batch_id, id, n_rows`` of null ids and of ids held by two or more distinct rows of their batch."""
    counted = distinct.groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.filter(F.col("id").isNull() | (F.col("n_rows") >= 2))


@dataclass(frozen=True)
class StoredRows:
    """The distinct rows of a staged table, written once for all rules that read them.

    ``repeated`` are the ids that make rows no features (see ``repeated_keys``); ``features`` are the other rows.
    """

    distinct: DataFrame
    repeated: DataFrame
    features: DataFrame


def stored_rows(staged: DataFrame, columns: Sequence[str]) -> StoredRows:
    """The distinct rows of a staged table with ``columns``, written to the shared folder.

    Only rows that share their id with another one are compared and shuffled.
    """
    single, others = _held_once(staged)
    compared = stored(distinct_parts(others, columns), "compared-rows")
    repeated = stored(repeated_keys(compared), "repeated-keys")
    # Null ids are among the repeated ones, but a join does not find them.
    copied = compared.filter(F.col("id").isNotNull()).join(repeated.select("batch_id", "id"), ["batch_id", "id"], "left_anti")
    feats = stored(single.select(*columns).unionByName(copied.select(*columns)), "features")
    rest = compared.join(repeated.select(F.col("batch_id").alias("_b"), F.col("id").alias("_id")), (F.col("batch_id") == F.col("_b")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    return StoredRows(feats.unionByName(rest.select(*columns)), repeated, feats)


def staged_keys(staged: DataFrame) -> DataFrame:
    """Every distinct ``(batch_id, id)`` of a staged table; a null id is one group per batch."""
    return staged.select("batch_id", "id").distinct()


def point_of(t: StagedType, df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add x, y: the point of a point feature type."""
    return df.withColumn(x, F.col("the_geom.x")).withColumn(y, F.col("the_geom.y"))


def load_staged(spark: SparkSession, folder: str, t: StagedType) -> DataFrame:
    return read_table(spark, folder, t.table)
