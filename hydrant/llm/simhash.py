"""Near-duplicate texts by SimHash: texts whose fingerprints differ in a few bits at most.

Fingerprints are compared exactly, tile by tile, with exclusive-or and bit
counts on numpy arrays.  Two fingerprints within the radius agree in some of
the blocks into which their bits are cut, so only those that share such
blocks lie in common tiles.  A crowded set of tiles is ordered by population
count, and pairs of tiles whose counts differ beyond the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hydrant.llm.chunks import gather, text_slices
from hydrant.operators.components import components
from hydrant.session import stored
from hydrant.sources.tables import read_table

WORDS_IN_SHINGLE, RADIUS, BITS = 4, 4, 64

#: Fingerprints in a tile, about.
TILE = 1024

#: Rows of one fingerprint that a task joins, about.
COMMON_ROWS = 100_000

#: Shingles whose bits are counted at once.
COUNTED = 1 << 18

_SEED = 42
_PLAIN = bytes(0x20 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints(texts: pa.Array, size: int = WORDS_IN_SHINGLE) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set where it is set in over half of the hashes of all word runs."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), nothing, space)  # a space ends each text
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(texts) + 1]
    plain = np.frombuffer(spaced.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes().translate(_PLAIN), np.uint8)
    blank = plain == 0x20
    after_blank = np.append(True, blank[:-1])
    starts = np.flatnonzero(~blank & after_blank)
    words = np.diff(np.searchsorted(starts, offsets - offsets[0]))
    # With one space behind every word, a run of words is one piece of the text.
    kept = ~(blank & after_blank)
    packed = plain[kept].tobytes()
    begin = starts - np.flatnonzero(~kept).searchsorted(starts)
    end = np.append(begin[1:], len(packed)) - 1
    counts = np.where(words >= size, words - size + 1, words > 0).astype(np.int64)
    first = gather(np.arange(len(starts)), np.cumsum(words) - words, counts)
    last = first + np.repeat(np.minimum(words, size), counts) - 1
    owner = np.repeat(np.arange(len(words)), counts)
    ones = np.zeros((len(words), BITS), np.int64)
    for k in range(0, len(first), COUNTED):
        part = slice(k, k + COUNTED)
        pieces = map(packed.__getitem__, map(slice, begin[first[part]].tolist(), end[last[part]].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(_SEED)), np.uint64, len(owner[part]))
        of_text = np.flatnonzero(np.append(True, np.diff(owner[part]) > 0))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[owner[part][of_text]] += np.add.reduceat(bits, of_text, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _fingerprint(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1), size).view(np.int64))], names=["doc_id", "fingerprint"])


def agreeing_bits(n: int, radius: int) -> list[int]:
    """Masks of which any two fingerprints within the radius agree in at least one, fine enough to spread ``n`` fingerprints over tiles."""
    blocks = radius + 1
    while blocks < BITS and n >> (BITS * (blocks - radius) // blocks) > TILE:
        blocks += 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    whole = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(whole, blocks - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _link(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two tiles that some other one is close to, and the least that each reaches within the tiles."""
    i, j = np.nonzero(np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius)
    a, b = left[i], right[j]
    if (a == b).all():
        return a[:0], a[:0]
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(np.zeros(0, np.int64),) * 2]
        sides = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns]
        for k in range(batch.num_rows):
            left, right = (values[offsets[k] : offsets[k + 1]] for offsets, values in (sides[0], sides[-1]))
            found.append(_link(left, right, radius))
        a, b = (np.concatenate(side) for side in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def close_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints (column ``fingerprint``, each once) within ``radius`` bits of each other."""
    masks = agreeing_bits(distinct.count(), radius)
    shared = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])
    rows = distinct.select("fingerprint", F.posexplode(shared).alias("mask", "shared"))
    sizes = rows.groupBy("mask", "shared").agg(F.ceil(F.count("*") / TILE).alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    ones = F.when(F.col("parts") > 1, F.bit_count("fingerprint")).otherwise(0)
    # Population counts of alike fingerprints lie close together, so a crowded set is cut by a hash as well.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    placed = rows.join(sizes, ["mask", "shared"]).withColumns({"ones": ones, "part": part})
    tiles = stored(placed.groupBy("mask", "shared", "parts", "ones", "part").agg(F.collect_list("fingerprint").alias("tile")), "tiles")
    within = tiles.select("tile").mapInArrow(partial(_links, radius=radius), "a long, b long")

    crowded = tiles.where("parts > 1")
    others = F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))
    left = crowded.select("mask", "shared", "ones", "part", F.col("tile").alias("left"), others.alias("other_part"), "parts")
    left = left.select("*", F.explode(F.sequence(F.col("ones"), F.col("ones") + radius)).alias("other_ones"))
    right = crowded.select("mask", "shared", F.col("ones").alias("other_ones"), F.col("part").alias("other_part"), F.col("tile").alias("right"), others.alias("part"))
    right = right.select("*", F.explode(F.sequence(F.col("other_ones") - radius, F.col("other_ones"))).alias("ones"))
    pairs = left.join(right, ["mask", "shared", "ones", "part", "other_ones", "other_part"]).where("ones < other_ones or part < other_part")
    across = pairs.select("left", "right").mapInArrow(partial(_links, radius=radius), "a long, b long")
    return within.union(across)


def similar_by_simhash(docs: DataFrame, radius: int = RADIUS, size: int = WORDS_IN_SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, fingerprint`` and ``component_id``, the smallest id that links lead to from it.

    A fingerprint summarises all runs of ``size`` words of the whole text, A
    to Z in lower case.  Fewer words are one run.  Null, empty and blank texts
    have the fingerprint zero and are linked like any other.  Repeated rows
    stay; a null id is a component's id only if all its ids are null.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(rows.mapInArrow(partial(_fingerprint, size=size), "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-fingerprints")
    roots = components(close_fingerprints(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Rows of a common fingerprint are dealt to several tasks.  At most one in COMMON_ROWS of all rows starts such a fingerprint.
    parts = F.floor(F.col("n") / COMMON_ROWS).cast("int")
    of_each = placed.join(least, "root").select("fingerprint", "component_id", F.explode(F.sequence(F.lit(0), parts)).alias("part"))
    common = distinct.where(F.col("n") >= COMMON_ROWS).select("fingerprint", parts.alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(0)) + 1).cast("int")
    return rows.join(common, "fingerprint", "left").withColumn("part", part).join(of_each, ["fingerprint", "part"]).select("doc_id", "fingerprint", "component_id")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table with fingerprints in hexadecimal digits and groups of near duplicates."""
    found = similar_by_simhash(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
