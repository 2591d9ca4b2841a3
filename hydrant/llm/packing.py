"""Packing documents into training sequences with a bounded number of open windows.

Each task keeps a fixed number of windows open and puts a document's rest into
the one it fits best.  When it fits none, the fullest window takes as much of
it as it has room for and is emitted full.  At the end the task merges what
its windows hold.  No data is shuffled and memory does not grow with the input.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.llm.chunks import library_encoder, text_slices
from hydrant.sources.tables import read_table

LENGTH, OPEN_WINDOWS = 4096, 64

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: doc_id, the piece's first id within the document, the piece's ids, all ids of the document.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Places pieces of documents; ``done`` gathers the rows of finished sequences."""

    def __init__(self, length: int, windows: int, first_sequence: int = 0) -> None:
        self.length, self.windows, self.sequence = length, windows, first_sequence
        self.open: list[tuple[int, list[Piece]]] = []  # room left, pieces
        self.done: list[tuple] = []

    def _emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place a document; what exceeds whole sequences goes to the open windows."""
        start = 0
        while len(ids) - start >= self.length:
            self._emit([(doc_id, start, ids[start : start + self.length], len(ids))])
            start += self.length
        while start < len(ids):
            rest = len(ids) - start
            room, k = min(((room, k) for k, (room, _) in enumerate(self.open) if room >= rest), default=(0, -1))
            if k < 0 and len(self.open) < self.windows:
                room, k = self.length, len(self.open)
                self.open.append((room, []))
            elif k < 0:
                room, k = min((room, k) for k, (room, _) in enumerate(self.open))
            part = min(rest, room)
            pieces = [*self.open[k][1], (doc_id, start, ids[start : start + part].copy(), len(ids))]
            start += part
            if part == room:
                self.open.pop(k)
                self._emit(pieces)
            else:
                self.open[k] = (room - part, pieces)

    def finish(self) -> None:
        """Merge the open windows into full sequences; the last ids make sequences whose lengths are powers of two."""
        pieces = [p for _, held in sorted(self.open, key=lambda w: w[0]) for p in held]
        left, self.open = sum(len(p[2]) for p in pieces), []
        while left:
            size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            taken, left = [], left - size
            while size:
                doc_id, start, ids, total = pieces.pop(0)
                if len(ids) > size:
                    pieces.insert(0, (doc_id, start + size, ids[size:], total))
                taken.append((doc_id, start, ids[:size], total))
                size -= len(taken[-1][2])
            self._emit(taken)

    def rows(self) -> pa.RecordBatch:
        done, self.done = self.done, []
        columns = zip(*done) if done else [[]] * 7
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in PIECE.split(", ")])


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, length: int, windows: int) -> Iterator[pa.RecordBatch]:
    encode = library_encoder(tokenizer_file)
    packer = Packer(length, windows, TaskContext.get().partitionId() << 36)
    for batch in text_slices(batches):
        ids, lengths = encode(batch.column(1))
        ids, lengths = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4"), lengths + 1
        for doc_id, end, n in zip(batch.column(0).to_pylist(), np.cumsum(lengths).tolist(), lengths.tolist()):
            packer.add(doc_id, ids[end - n : end])
        yield packer.rows()
    packer.finish()
    yield packer.rows()


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, length: int = LENGTH, windows: int = OPEN_WINDOWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` ids; returns a row for each piece of a document.

    A document is its text's ids and ``end_id``; null and empty texts are that
    one id.  Every id lies in exactly one piece, repeated rows are packed as
    often as they occur, and other columns are not read.  All sequences are
    full but for a task's last few, whose lengths are powers of two, so none
    needs padding.  ``offset`` is the piece's place in its sequence.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(partial(_pack, tokenizer_file=tokenizer_file, end_id=end_id, length=length, windows=windows), PIECE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 4096 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
