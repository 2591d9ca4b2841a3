"""Token files: the ids of whole documents, in order of their document id, coded with Simple-8b.

A file is a Parquet file of pages.  A page lists its documents with their
counts of ids and holds the coded ids of all of them, so a reader can take
single pages and Spark's own commit protocol guards the write: a lost executor
leaves no half-written file behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrant.llm import simple8b
from hydrant.llm.chunks import library_encoder, text_slices
from hydrant.session import fresh_folder
from hydrant.sources.tables import read_table

#: About so many ids make a page.
PAGE_IDS = 1 << 18

#: shard: files in order; shard_start: ids before the page in its file; blocks: the word at which each block starts.
PAGE = "shard int, shard_start long, doc_ids array<long>, lengths array<long>, n_ids long, words binary, blocks array<int>, escapes binary"


def _pages(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    encode = library_encoder(tokenizer_file)
    shard, written = TaskContext.get().partitionId(), 0
    for batch in text_slices(batches):
        ids, lengths = encode(batch.column(1))
        if end_id is not None:
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
        ends = np.cumsum(lengths)
        cuts = [0, *(np.flatnonzero(np.diff(ends // PAGE_IDS)) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            page = ids[ends[a] - lengths[a] : ends[b - 1]]
            words, blocks, escapes = simple8b.pack(page)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([written], pa.int64()),
                    pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    pa.array([lengths[a:b]], pa.list_(pa.int64())),
                    pa.array([len(page)], pa.int64()),
                    pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    pa.array([blocks], pa.list_(pa.int32())),
                    pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
                ],
                names=["shard", "shard_start", "doc_ids", "lengths", "n_ids", "words", "blocks", "escapes"],
            )
            written += len(page)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write its ids, followed by ``end_id``, as token files at ``path``.

    Documents come in ascending order of their id over all files, null ids
    first and equal ids by a hash of their text.  Null texts count as empty;
    repeated rows are written as often as they occur.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    pages = ordered.mapInArrow(partial(_pages, tokenizer_file=tokenizer_file, end_id=end_id), PAGE)
    pages.write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            code = [np.frombuffer(page["words"], "<u8"), np.array(page["blocks"], np.int64), np.frombuffer(page["escapes"], "<u8")]
            ids = simple8b.unpack(*code, page["n_ids"]).astype("<u4")
            lengths = np.array(page["lengths"], np.int64)
            ends = np.cumsum(lengths)
            values = pa.py_buffer(ids.tobytes())
            offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(page["doc_ids"], pa.int64()),
                    pa.array(page["start"] + ends - lengths),
                    pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, values]),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and its ``ids`` (little-endian unsigned 32-bit)."""
    pages = spark.read.schema(PAGE).parquet(path)
    ends = pages.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = ends.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    # One row for each file, so this side stays small however long the files are.
    placed = pages.join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("shard_start"))
    fields = placed.select("start", "doc_ids", "lengths", "n_ids", "words", "blocks", "escapes")
    return fields.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def documents_to_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as token files and read them back: place, count and checksum of each document's ids."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
