"""Near-duplicate texts: a Jaccard join on word shingles with a MinHash LSH forest.

Each text has one key in each trie of the forest: a byte of ``DEPTH`` MinHash
values in turn, so that the leading bytes of a key are a prefix of its
signature, and texts with a common prefix lie side by side in the sorted trie.
Texts that share a whole key in some trie are compared first, exactly on their
shingles.  The similarities of the links found tell how many more such links
share no key; while these are too many, the prefixes that must agree are
shortened by one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.llm.chunks import ChunkEncoder, text_slices, worker_encoder
from hydrant.operators.components import components
from hydrant.session import stored
from hydrant.sources.tables import read_table

WORDS_IN_SHINGLE, THRESHOLD = 5, 0.8

#: Tries of the forest, values in a key (a byte each), and the share of links to find.
TRIES, DEPTH, RECALL = 28, 8, 0.999

#: Candidates that hang together are verified in parts of about so many texts or bytes.
PART_TEXTS, PART_BYTES = 1000, 8_000_000

_WORD = regex.compile(r"\w+")
_ROWS = "doc_id long, digest binary, bytes long, row long"


def _word_hashes(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [_WORD.findall(c.lower()) for c in chunks]
    return np.array([crc32(w.encode()) for words in found for w in words], np.int64), np.array([len(w) for w in found], np.int64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(words: np.ndarray, lengths: np.ndarray, size: int = WORDS_IN_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their number for each text; a shorter text is one run, one without words none."""
    counts = np.where(lengths >= size, lengths - size + 1, lengths > 0).astype(np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    padded = np.concatenate([words.astype(np.uint64) + np.uint64(1), np.zeros(size, np.uint64)])
    owner_after = np.concatenate([owner, np.full(size, -1)])
    value = np.zeros(len(words), np.uint64)
    for k in range(size):
        word = np.where(owner_after[k : k + len(words)] == owner, padded[k : k + len(words)], 0)
        value = _mix(value * np.uint64(3) + word + np.uint64(k))
    return value[place < counts[owner]], counts


def found_share(similarity: float | np.ndarray, tries: int, length: int) -> float | np.ndarray:
    """The chance that two texts share a prefix of ``length`` values in some trie."""
    return 1 - (1 - similarity**length) ** tries


def prefix_length(threshold: float, tries: int, depth: int, recall: float) -> int:
    """The longest prefix at which a pair at the threshold meets in some trie with the wanted recall."""
    length = depth
    while length > 1 and found_share(threshold, tries, length) < recall:
        length -= 1
    return length


def _keys(values: np.ndarray, counts: np.ndarray, tries: int) -> np.ndarray:
    """For each text with shingles its key in each trie."""
    out = np.zeros((int((counts > 0).sum()), tries), np.uint64)
    start = (np.cumsum(counts) - counts)[counts > 0]
    factors = np.random.default_rng(11).integers(1, 1 << 63, (tries, DEPTH, 2)).astype(np.uint64) | np.uint64(1)
    hashed = np.empty_like(values)
    for trie in range(tries):
        for factor, shift in factors[trie]:
            np.multiply(values, factor, out=hashed)
            np.add(hashed, shift, out=hashed)
            out[:, trie] = out[:, trie] << np.uint64(8) | _mix(np.minimum.reduceat(hashed, start)) & np.uint64(255)
    return out.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, tries: int) -> Iterator[pa.RecordBatch]:
    encode = worker_encoder("word hashes", lambda: ChunkEncoder(_word_hashes))
    for batch in text_slices(batches):
        values, counts = shingles(*encode(batch.column(1)), size)
        keys = _keys(values, counts, tries) if len(values) else np.zeros((0, tries), np.int64)
        offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, tries, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
        columns = [c for k, c in enumerate(batch.columns) if k != 1]
        yield pa.RecordBatch.from_arrays([*columns, lists], names=[*(n for n in batch.schema.names if n != "text"), "keys"])


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each of ``b``."""
    sets = [*a, *b]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen > 1
    column, row = (np.cumsum(common) - 1)[column[common[column]]], row[common[column]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(a), len(b)), np.float32)
    width = 2048
    for first in range(0, int(common.sum()), width):
        at = slice(*np.searchsorted(column, [first, first + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[row[at], column[at] - first] = 1
        shared += present[: len(a)] @ present[len(a) :].T
    return shared


def _verify(group: pd.DataFrame, size: int, threshold: float, tries: int, length: int) -> pd.DataFrame:
    """Links between two parts of a group, or within one: for each text its links and the least text they lead to.

    ``missed`` is the number of links that probably share no prefix of
    ``length`` values for those found: one found with a chance of 0.9 stands for 1 / 0.9 links.
    """
    group = group.drop_duplicates("node")
    encode = worker_encoder("word hashes", lambda: ChunkEncoder(_word_hashes))
    values, counts = shingles(*encode(pa.array(group["text"], pa.string())), size)
    sets = [np.unique(s) for s in np.split(values, np.cumsum(counts)[:-1])]
    node, part = group["node"].to_numpy(), group["part"].to_numpy()
    left, right = np.flatnonzero(part == group["first"].iloc[0]), np.flatnonzero(part == group["second"].iloc[0])
    links, root, missed = np.zeros(len(node), np.int64), node.copy(), np.zeros(len(node))
    if len(left) and len(right):
        lengths = np.array([len(s) for s in sets], np.float64)
        shared = _overlaps([sets[i] for i in left], [sets[i] for i in right])
        either = lengths[left][:, None] + lengths[right] - shared
        alike = shared >= threshold * either - 1e-6
        alike &= node[left][:, None] != node[right]
        links[left] += alike.sum(axis=1)
        if group["first"].iloc[0] != group["second"].iloc[0]:
            links[right] += alike.sum(axis=0)
        i, j = np.nonzero(alike)
        beyond = 1 / found_share(shared[i, j] / either[i, j], tries, length) - 1
        i, j = left[i], right[j]
        np.add.at(missed, i, beyond)
        if group["first"].iloc[0] != group["second"].iloc[0]:
            np.add.at(missed, j, beyond)
        while True:
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
            if (root == before).all():
                break
    return pd.DataFrame({"node": node, "root": root, "links": links, "missed": missed})


def text_digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text.cast("string"), F.lit("")).cast("binary")))


def _parts(met: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut candidates into parts that a task can hold: ``root, part, node``, and the pairs of parts to compare: ``root, first, second``.

    ``met`` has a row ``trie, prefix, node, least`` for each text that shares a
    prefix, with the least text that has it.  Texts with the same least
    neighbour stay together where they can, and two parts are compared only
    if a text of one shares a prefix with a text of the other.
    """
    roots = components(met.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())
    near = met.groupBy("node").agg(F.min("least").alias("lead")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    near = stored(near.join(texts.select("node", F.greatest(F.lit(1 / PART_TEXTS), F.col("bytes") / PART_BYTES).alias("load")), "node"), "candidates")
    leads = near.groupBy("root", "lead").agg(F.sum("load").alias("of_lead"))
    loads = leads.join(leads.groupBy("root").agg(F.sum("of_lead").alias("of_root")), "root")
    spread = F.when(F.col("of_lead") > 1, F.xxhash64("lead", F.pmod(F.xxhash64("node"), F.ceil("of_lead")))).otherwise(F.pmod(F.xxhash64("lead"), F.ceil("of_root")))
    parts = near.join(loads, ["root", "lead"]).select("root", F.when(F.col("of_root") > 1, spread).otherwise(0).alias("part"), "node", (F.col("of_root") > 1).alias("cut"))
    parts = stored(parts, "parts")
    places = met.join(parts.where("cut"), "node").select("trie", "prefix", "root", "part").distinct()
    pairs = places.withColumnRenamed("part", "first").join(places.withColumnRenamed("part", "second"), ["trie", "prefix", "root"]).where("first <= second")
    whole = parts.where("not cut").select("root", F.col("part").alias("first"), F.col("part").alias("second"))
    return parts.drop("cut"), pairs.select("root", "first", "second").union(whole).distinct()


def _prefix(length: int) -> Column:
    return F.shiftrightunsigned("key", 8 * (DEPTH - length))


def _links(source: DataFrame, ones: DataFrame, forest: DataFrame, length: int, threshold: float, size: int, tries: int) -> DataFrame:
    """The verified links of texts that share a prefix of ``length`` values (see ``_verify``)."""
    at = forest.select("trie", _prefix(length).alias("prefix"), "node")
    least = at.groupBy("trie", "prefix").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    parts, pairs = _parts(stored(at.join(least, ["trie", "prefix"]), "met"), ones)
    pairs = pairs.select("*", F.explode(F.array_distinct(F.array("first", "second"))).alias("part"))
    held = parts.join(pairs, ["root", "part"]).join(ones.select("node", F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest")), "node")
    # The id in the key spreads the copies of a text, of which one is needed.
    held = held.join(source.select("doc_id", "digest", "text"), F.col("of_id").eqNullSafe(F.col("doc_id")) & (F.col("of_digest") == F.col("digest")))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        return _verify(group, size, threshold, tries, length)

    groups = held.select("root", "node", "part", "first", "second", "text").groupBy("root", "first", "second")
    return stored(groups.applyInPandas(verify, "node long, root long, links long, missed double").where("links > 0"), "links")


def near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, size: int = WORDS_IN_SHINGLE, tries: int = TRIES, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document its group of similar texts: ``doc_id, group_id, n_links, group_size, digest, kept``.

    Two texts are linked when the sets of their shingles (runs of ``size``
    words in lower case, without punctuation) have a Jaccard similarity of at
    least ``threshold``; ``n_links`` counts the different texts linked to this one.
    Groups are what links connect; ``group_id`` is their smallest document id.
    Copies of a text share its links and group.  A text with fewer words is a
    single shingle; null, empty and wordless texts only equal their copies.
    Null ids are never a group's id unless all are null.  ``kept`` marks one row
    of each group, of those with the smallest id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), text_digest(text).alias("digest"), F.octet_length(text).cast("long").alias("bytes"), F.monotonically_increasing_id().alias("row"))
    rows = stored(source.mapInArrow(partial(_signatures, size=size, tries=tries), f"{_ROWS}, keys array<long>"), "signatures")

    # Copies count once from here on; the first row of a text stands for it.
    texts = stored(rows.groupBy("digest").agg(F.min("row").alias("node"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"), F.count("*").alias("copies")), "texts")
    ones = rows.withColumnRenamed("row", "node").join(texts.select("node"), "node", "left_semi")

    # The forest holds only keys that share the shortest prefix that may be needed.
    shortest = prefix_length(threshold, tries, DEPTH, recall)
    keys = ones.select("node", F.posexplode("keys").alias("trie", "key")).withColumn("prefix", _prefix(shortest))
    shared = keys.groupBy("trie", "prefix").agg(F.count("*").alias("n")).where("n > 1")
    forest = keys.join(shared, ["trie", "prefix"]).select("trie", "key", "node")
    forest = stored(forest.repartitionByRange("trie", "key", "node").sortWithinPartitions("trie", "key", "node"), "forest")

    for length in range(DEPTH, shortest - 1, -1):
        found = _links(source, ones, forest, length, threshold, size, tries)
        links, missed = found.agg(F.coalesce(F.sum("links"), F.lit(0)), F.coalesce(F.sum("missed"), F.lit(0))).first()
        if links >= recall * (links + missed):
            break

    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    placed = texts.join(groups, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    of_group = placed.groupBy("root").agg(F.min("first").alias("least"), F.sum("copies").alias("group_size"))
    placed = placed.join(of_group, "root").select("digest", "least", F.coalesce("n_links", F.lit(0)).alias("n_links"), "group_size")
    kept = F.col("row") == F.col("least.row")
    return rows.select("doc_id", "digest", "row").join(placed, "digest").select("doc_id", F.col("least.doc_id").alias("group_id"), "n_links", "group_size", "digest", kept.alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts of which five-word shingles agree to 0.8 or more, and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("digest")
