"""Byte-level BPE in batched numpy rounds.

The symbols of many words lie in one flat array.  In each round every word
merges its lowest-ranked pair wherever it occurs; ranks are found by binary
search over the sorted keys of all pairs.  Words drop out when no pair of
theirs can be merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.llm.chunks import ChunkEncoder, byte_characters, gather, text_slices, worker_encoder
from hydrant.sources.tables import read_table

#: White space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The split pattern of the byte-level vocabularies.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_NONE = np.int64(1) << 60


class BytePairs:
    """Vocabulary and merges of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        of_char = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in of_char.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank
        # The bytes of every id in one array, for decoding.
        names = {i: bytes(of_char[c] for c in token) for token, i in vocab.items() if token not in special}
        names |= {i: token.encode() for token, i in special.items()}
        pieces = [names.get(i, b"") for i in range(max(names) + 1)]
        self.piece_length = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge(self, symbols: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words that lie one after another; returns their ids and the words' counts."""
        counts = length.copy()
        finished: list[tuple[np.ndarray, np.ndarray]] = []  # words and their ids
        words = np.flatnonzero(length)
        length = length[words]
        rank = self._rank(symbols, np.append(symbols[1:], 0)) if len(symbols) else np.zeros(0, np.int64)
        while len(words):
            ends = np.cumsum(length)
            rank[ends - 1] = _NONE  # a word's last symbol has no partner
            lowest = np.minimum.reduceat(rank, ends - length)
            done = lowest == _NONE
            if done.any():
                gone = np.repeat(done, length)
                finished.append((words[done], symbols[gone]))
                counts[words[done]] = length[done]
                words, length, lowest = words[~done], length[~done], lowest[~done]
                symbols, rank = symbols[~gone], rank[~gone]
                if not len(words):
                    break
            hit = rank == np.repeat(lowest, length)
            # Of overlapping pairs (equal symbols in a row) every second one merges, from the left.
            at = np.flatnonzero(hit)
            if (np.diff(at) == 1).any():
                first = np.concatenate([[True], np.diff(at) != 1])
                run = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]
                at = at[run % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            length = np.add.reduceat(keep, np.cumsum(length) - length, dtype=np.int64)
            place = np.cumsum(keep) - 1
            symbols, rank = symbols[keep], rank[keep]
            # Only pairs beside a merged symbol have changed.
            changed = place[at]
            changed = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
            rank[changed] = self._rank(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
        out = np.zeros(int(counts.sum()), np.int64)
        start = np.cumsum(counts) - counts
        for words, ids in finished:
            out[gather(np.arange(len(out)), start[words], counts[words])] = ids
        return out, counts

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks in one array, and each chunk's count."""
        words, owner, fixed = [], [], []
        for k, chunk in enumerate(chunks):
            parts = self.split_special.split(chunk) if self.split_special else [chunk]
            for part in parts:
                found = [part] if part in self.special else WORDS.findall(part)
                fixed += [self.special.get(part, -1)] * len(found)
                words += found
                owner += [k] * len(found)
        coded = [w.encode() for w in words]
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        fixed = np.array(fixed, np.int64)
        special = np.flatnonzero(fixed >= 0)
        symbols = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        if len(special):
            first = (np.cumsum(length) - length)[special]
            keep = np.ones(len(symbols), bool)
            keep[gather(np.arange(len(symbols)), first, length[special])] = False
            keep[first] = True
            symbols[first] = fixed[special]
            symbols, length[special] = symbols[keep], 1
        ids, counts = self.merge(symbols, length)
        return ids, np.bincount(np.array(owner, np.int64), counts, len(chunks)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not valid UTF-8 become replacement characters, unknown ids nothing."""
        ids = ids[ids < len(self.piece_length)]
        return gather(self.piece_bytes, self.piece_start[ids], self.piece_length[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(tokenizer_file: str) -> BytePairs:
    """The model, one for each Python worker."""
    return BytePairs(tokenizer_file)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    encode = worker_encoder(f"byte pairs of {tokenizer_file}", lambda: ChunkEncoder(byte_pairs(tokenizer_file).encode))
    for batch in text_slices(batches):
        ids, lengths = encode(batch.column(1))
        offsets = pa.py_buffer((np.concatenate([[0], np.cumsum(lengths)]) * 4).astype("<i4").tobytes())
        coded = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), coded], names=["doc_id", "n_tokens", "ids"])


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``ids`` (little-endian unsigned 32-bit) and their number ``n_tokens``.

    Null and empty texts have no ids; repeated rows are encoded as often as
    they occur; other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(partial(_encode, tokenizer_file=tokenizer_file), "doc_id long, n_tokens long, ids binary")


def _decode(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    model = byte_pairs(tokenizer_file)
    for batch in text_slices(batches, text=2):
        texts = [model.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the ``text`` of the ids that ``encode_documents`` returns; null ids decode to an empty text."""
    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(partial(_decode, tokenizer_file=tokenizer_file), "doc_id long, n_tokens long, ids binary, text string")


def encoded_and_decoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table encoded and decoded again, with digests of ids and texts."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode_documents(encode_documents(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
