"""Exact duplicates by a tree-merge of sorted digest runs.

Every partition sorts the digests of its texts into a run with one entry for
each text.  Partitions then exchange runs in rounds: runs of neighbouring
partitions meet, slice by slice of the digests, and equal entries become one
that keeps the retained document and the number of copies.  A text with very
many copies thus shrinks to one entry per partition before it travels.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.session import stored
from hydrant.sources.tables import read_table

#: So many neighbouring runs merge in a round.
FAN_IN = 16

RUN = "node int, digest binary, size long, keep_id long, keep_row long, copies long"


def folded_text(text: Column) -> Column:
    """The text with the letters A to Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make neighbours with the same node, digest and size one entry: the last of them, with all copies."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        batch = pa.RecordBatch.from_arrays(batch.columns, names=batch.schema.names)  # Spark's batches differ in what may be null
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        if not rows.num_rows:
            continue
        same = np.ones(rows.num_rows - 1, bool)
        for name in ("node", "digest", "size"):
            column = rows.column(name)
            same &= pc.equal(column.slice(0, rows.num_rows - 1), column.slice(1)).to_numpy()
        last = np.append(np.flatnonzero(~same), rows.num_rows - 1)
        copies = np.add.reduceat(rows.column("copies").to_numpy(), np.append(0, last[:-1] + 1))
        merged = rows.take(pa.array(last)).set_column(5, "copies", pa.array(copies)).combine_chunks().to_batches()[0]
        held = merged.slice(merged.num_rows - 1)
        yield merged.slice(0, merged.num_rows - 1)
    if held:
        yield held


def duplicate_texts(docs: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the one that stays of all with the same text: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical with A to Z in lower case; digest
    and length must both agree.  ``keep`` is ``"smallest"`` or ``"largest"``:
    the document id that stays.  Null texts equal empty ones, a null id stays
    only where all are null, and of repeated rows with the same id and text one is kept.
    """
    text = folded_text(F.col(text_col).cast("string"))
    rows = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.octet_length(text).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("node"),
        ),
        "text-digests",
    )
    towards_end = F.desc_nulls_first if keep == "smallest" else F.asc_nulls_first
    order = ["node", "digest", "size", towards_end("keep_id"), F.desc("keep_row")]
    runs = rows.select("node", "digest", "size", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"))
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merge, RUN)
    nodes = (rows.agg(F.max("node")).first()[0] or 0) + 1
    while True:
        nodes = -(-nodes // fan_in)
        met = runs.withColumn("node", F.floor(F.col("node") / fan_in).cast("int")).repartition("node", "digest")
        runs = met.sortWithinPartitions(*order).mapInArrow(_merge, RUN)
        if nodes == 1:
            break
    kept = runs.select("digest", "size", "keep_id", "keep_row", F.col("copies").alias("group_size"))
    found = rows.join(kept, ["digest", "size"])
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of the same text that stays, which has the largest id."""
    found = duplicate_texts(read_table(spark, folder, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
