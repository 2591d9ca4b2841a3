"""Hard negatives: rows of another label that are nearly as close to an anchor as its closest rows of the same label.

Anchors are compared with all rows, in cells of a block of anchors and a group
of candidates, which Spark deals to its tasks.  Scores are whole numbers.  A
tile of them is one matrix product by Strassen's recursion, which stays exact.
Each cell keeps the best few rows of every anchor; such lists merge, so the
last step only joins short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrant.llm.vectors import fixed_point, sound_vectors
from hydrant.session import stored

#: Vectors are rounded down to multiples of 1 / SCALE.
SCALE = 256

#: Rows that are kept for each anchor, and for each of these.
POSITIVES, NEGATIVES = 5, 5

#: A negative's score is at least this percentage of the positive's.
LEAST_PERCENT = 80

#: Anchors that a cell holds, and the sizes of a tile of scores.
BLOCK_ANCHORS, TILE_ANCHORS, TILE_BITS = 16_384, 512, 12

#: Matrices with a side up to this are multiplied directly.
LEAF = 32

#: Above all scores; ranked scores of this size still fit 64 bits.
BEYOND = 1 << 48
_NONE = -(1 << 62)

_CELL = "cell long, is_candidate boolean, id long, label long, vector array<float>, windows array<struct<id:long,low:long,high:long>>"
_FOUND = "anchor_id long, window_id long, high long, score long, id long"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, with seven products of half the size instead of eight."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
        # Whole numbers below 2 ** 53 are exact in floating point, where products are much faster.
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if largest < 1 << 53 else a @ b
    (m, k), n = a.shape, b.shape[1]
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    a11, a12, a21, a22 = a[: m // 2, : k // 2], a[: m // 2, k // 2 :], a[m // 2 :, : k // 2], a[m // 2 :, k // 2 :]
    b11, b12, b21, b22 = b[: k // 2, : n // 2], b[: k // 2, n // 2 :], b[k // 2 :, : n // 2], b[k // 2 :, n // 2 :]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((m, n), np.int64)
    out[: m // 2, : n // 2] = p1 + p4 - p5 + p7
    out[: m // 2, n // 2 :] = p3 + p5
    out[m // 2 :, : n // 2] = p2 + p4
    out[m // 2 :, n // 2 :] = p1 - p2 + p3 + p6
    return out


class _Block:
    """The anchors of a cell and, for each of their windows of scores, the best rows seen so far."""

    def __init__(self, parts: list[pa.RecordBatch], scale: int, kept: int, same_label: bool) -> None:
        anchors = pa.Table.from_batches(parts).combine_chunks()
        self.scale, self.kept, self.same_label = scale, kept, same_label
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.rows = np.concatenate([fixed_point(part.column("vector"), scale) for part in parts])
        lists = anchors["windows"].to_pylist()
        self.windows = np.full((max(map(len, lists)), len(lists), 3), [0, 1, 0])  # id, low, high; these let nothing in
        for i, windows in enumerate(lists):
            for k, window in enumerate(windows):
                self.windows[k, i] = window["id"], window["low"], window["high"]
        shape = (*self.windows.shape[:2], kept)
        self.scores, self.found = np.full(shape, _NONE), np.zeros(shape, np.int64)

    def see(self, batch: pa.RecordBatch) -> None:
        """Let a batch of candidates compete for the windows of all anchors."""
        ids, labels, rows = batch.column("id").to_numpy(), batch.column("label").to_numpy(), fixed_point(batch.column("vector"), self.scale)
        order = np.argsort(ids, kind="stable")
        for first in range(0, len(ids), 1 << TILE_BITS):
            tile = order[first : first + (1 << TILE_BITS)]
            for a in range(0, len(self.ids), TILE_ANCHORS):
                self._compete(slice(a, a + TILE_ANCHORS), ids[tile], labels[tile], np.ascontiguousarray(rows[tile].T))

    def _compete(self, anchors: slice, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray) -> None:
        last = (1 << TILE_BITS) - 1
        # Of equal scores the smaller id, which comes first in the tile, ranks higher.
        ranked = (strassen(self.rows[anchors], columns) << TILE_BITS) + (last - np.arange(len(ids)))
        allowed = ((self.labels[anchors, None] == labels) == self.same_label) & (self.ids[anchors, None] != ids)
        ranked[~allowed] = _NONE
        ranked.sort(axis=1)
        for k, window in enumerate(self.windows[:, anchors]):
            below = (ranked <= (window[:, 2, None] << TILE_BITS) + last).sum(axis=1)
            at = below[:, None] - 1 - np.arange(self.kept)
            best = np.where(at >= 0, np.take_along_axis(ranked, np.maximum(at, 0), axis=1), _NONE)
            score = np.where(best == _NONE, _NONE, best >> TILE_BITS)
            score[score < window[:, 1, None]] = _NONE
            scores = np.concatenate([self.scores[k, anchors], score], axis=1)
            found = np.concatenate([self.found[k, anchors], ids[np.minimum(last - (best & last), len(ids) - 1)]], axis=1)
            order = np.lexsort((found, -scores))[:, : self.kept]
            self.scores[k, anchors] = np.take_along_axis(scores, order, axis=1)
            self.found[k, anchors] = np.take_along_axis(found, order, axis=1)

    def result(self) -> pa.RecordBatch:
        k, i, j = np.nonzero(self.scores != _NONE)
        columns = [self.ids[i], self.windows[k, i, 0], self.windows[k, i, 2], self.scores[k, i, j], self.found[k, i, j]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _FOUND.split(", ")])


def _search(batches: Iterator[pa.RecordBatch], **options: int) -> Iterator[pa.RecordBatch]:
    """The best rows for each anchor of each cell; a cell's anchors come before its candidates."""
    cell, parts, block = None, [], None
    for batch in batches:
        at, candidate = batch.column("cell").to_numpy(), batch.column("is_candidate").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero((np.diff(at) != 0) | np.diff(candidate)) + 1).tolist(), len(at)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if at[a] != cell:
                if block:
                    yield block.result()
                cell, parts, block = at[a], [], None
            if not candidate[a]:
                parts.append(batch.slice(a, b - a))
            elif parts:
                block = block or _Block(parts, **options)
                block.see(batch.slice(a, b - a))
    if block:
        yield block.result()


def _best(anchors: DataFrame, rows: DataFrame, scale: int, kept: int, same_label: bool) -> DataFrame:
    """For each anchor and window its best ``kept`` rows: ``anchor_id, window_id, high, best``, a list of (-score, id)."""
    groups = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    ours = anchors.select(every(groups).alias("group"), spread(blocks).alias("block"), F.lit(False).alias("is_candidate"), "id", "label", "vector", "windows")
    none = F.lit(None).cast("array<struct<id:long,low:long,high:long>>")
    theirs = rows.select(every(blocks).alias("block"), spread(groups).alias("group"), F.lit(True).alias("is_candidate"), "id", "label", "vector", none.alias("windows"))
    cells = ours.unionByName(theirs).withColumn("cell", F.col("block") * groups + F.col("group")).select(*(f.split()[0] for f in _CELL.split(", ")[:5]), "windows")
    dealt = cells.repartition("cell").sortWithinPartitions("cell", "is_candidate")
    found = dealt.mapInArrow(partial(_search, scale=scale, kept=kept, same_label=same_label), _FOUND)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), "id"))), 1, kept)
    return found.groupBy("anchor_id", "window_id", "high").agg(best.alias("best"))


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Per anchor and positive its hardest negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors, each rounded down to whole
    numbers after multiplying by ``scale``.  Higher ones come first, and of
    equal ones the smaller id.  An anchor's positives are its best other rows
    of the same label.  Negatives have another label and score no more than the
    positive, but at least ``least_percent`` of it.

    ``is_anchor`` is a condition on ``rows``.  Rows with a null id or label, or a
    null or damaged vector, take no part.  Of rows that share an id, only the one with
    the smallest label and vector counts.  Anchors without positives or negatives have no row.
    """
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<float>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    sound = sound_vectors(named.where("id is not null and label is not null"), "vector")
    once = sound.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    rows = stored(once.select("id", "row.*"), "vectors")
    anchors = rows.where("is_anchor")

    window = lambda id_, low, high: F.struct(id_.cast("long").alias("id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anywhere = F.array(window(F.lit(0), F.lit(-BEYOND), F.lit(BEYOND)))
    closest = _best(anchors.withColumn("windows", anywhere), rows, scale, positives, True)
    score = lambda p: -p["score"]
    # Below zero no score is between the percentage of another and that itself.
    windows = F.transform(F.filter("best", lambda p: score(p) >= 0), lambda p: window(p["id"], F.ceil(score(p) * F.lit(least_percent).cast("decimal(3,0)") / 100), score(p)))
    asked = stored(anchors.join(closest.select(F.col("anchor_id").alias("id"), windows.alias("windows")), "id").where("size(windows) > 0"), "positives")
    found = _best(asked, rows, scale, negatives, False)
    each = found.select("anchor_id", F.col("window_id").alias("positive_id"), F.col("high").alias("positive_score"), F.posexplode("best").alias("at", "negative"))
    return each.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score", (-F.col("negative.score")).alias("negative_score"))
