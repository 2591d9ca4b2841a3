"""Quality scores of documents from random-indexing word vectors and a small neural network.

Every word and every word shape has a fixed sparse random vector.  A word's
vector also takes in those of the words around it in the training texts, so
words used alike lie close.  A document is the mean of its vectors with its
length and share of repeated words; a network with one hidden layer scores it,
and a temperature fitted on rows kept out of training calibrates the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant.llm.chunks import ChunkEncoder, text_slices, worker_encoder
from hydrant.sources.tables import read_table

#: The model is fitted on at most so many labelled documents, taken in order of a hash of their id.
TRAINING_ROWS = 6_000

#: Words and shapes are hashed to so many vectors of so many numbers.
WORDS, SHAPES, SIZE = 1 << 14, 1 << 10, 48

#: Documents with a lower score are rejected.
THRESHOLD = 0.3


def _codes(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word the code of its letters and that of its shape, such as ``Xx,`` for ``Words,``."""
    out = np.empty((len(chunks), 2), np.int64)
    for k, chunk in enumerate(chunks):
        word = chunk.strip()
        shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d_A-Z]+", "x", re.sub(r"[A-Z]+", "X", word)).replace("XxX", "X"))
        out[k] = crc32(word.lower().encode()) % WORDS, WORDS + crc32(shape.encode()) % SHAPES
    return out.ravel(), np.full(len(chunks), 2, np.int64)


def index_vectors(seed: int = 7) -> np.ndarray:
    """A sparse random vector of six signs for every code."""
    random = np.random.default_rng(seed)
    vectors = np.zeros((WORDS + SHAPES, SIZE), np.float32)
    at = random.integers(0, SIZE, (len(vectors), 6))
    np.put_along_axis(vectors, at, random.choice(np.float32([-1, 1]), at.shape), axis=1)
    return vectors


def _pool(codes: np.ndarray, lengths: np.ndarray, vectors: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """The features of each document: mean vector, share of words that repeat the one before, logarithm of its length."""
    total = np.zeros((len(lengths), vectors.shape[1]), np.float32)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    for a in range(0, len(codes), block):
        own = owner[a : a + block]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        total[own[first]] += np.add.reduceat(vectors[codes[a : a + block]], first, axis=0)
    mean = total / np.maximum(lengths, 1)[:, None]
    words, of = codes[::2], owner[::2]
    again = np.bincount(of[1:], (words[1:] == words[:-1]) & (of[1:] == of[:-1]), len(lengths)) / np.maximum(lengths // 2, 1)
    return np.column_stack([mean, again, np.log1p(lengths)])


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def score(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        x = (_pool(codes, lengths, self.vectors.astype(np.float32)) - self.centre) / self.spread
        return _sigmoid((np.tanh(x @ self.hidden + self.hidden_bias) @ self.out + self.out_bias) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit(texts: list[str | None], labels: list[int], hidden: int = 24, epochs: int = 60, seed: int = 7) -> QualityModel:
    """Fit a model to texts with labels 0 and 1; without both labels its score is the smoothed share of label 1."""
    y = np.array(labels, np.float64)
    codes, lengths = ChunkEncoder(_codes)(pa.array(texts, pa.string()))
    index = index_vectors(seed)
    # Words learn from the two words on either side; the shapes keep their own vectors.
    words, vectors = codes[::2], index.copy()
    seen = np.zeros(len(index), np.float32)
    context = np.zeros_like(index)
    for distance in (1, 2):
        for a in range(0, len(words) - distance, 1 << 16):
            left, right = words[a : a + (1 << 16)][: len(words) - distance - a], words[a + distance : a + distance + (1 << 16)]
            for of, other in ((left, right), (right, left)):
                order = np.argsort(of, kind="stable")
                first = np.flatnonzero(np.diff(of[order], prepend=-1))
                context[of[order][first]] += np.add.reduceat(index[other[order]], first, axis=0)
                seen += np.bincount(of, minlength=len(index))
    vectors += context / np.maximum(seen, 1)[:, None]

    x = _pool(codes, lengths, vectors)
    centre, spread = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(SIZE + 2), np.ones(SIZE + 2))
    random = np.random.default_rng(seed)
    weights = [random.normal(0, (SIZE + 2) ** -0.5, (SIZE + 2, hidden)), np.zeros(hidden), np.zeros(hidden), np.array(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))]
    temperature = 1.0
    if 0 < y.sum() < len(y):
        x = (x - centre) / spread
        kept_out = np.arange(len(y)) % 5 == 4
        rows = np.flatnonzero(~kept_out)
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            for part in np.array_split(random.permutation(rows), max(1, len(rows) // 64)):
                step += 1
                h = np.tanh(x[part] @ weights[0] + weights[1])
                error = (_sigmoid(h @ weights[2] + weights[3]) - y[part]) / len(part)
                back = np.outer(error, weights[2]) * (1 - h**2)
                slopes = [x[part].T @ back + 1e-3 * weights[0], back.sum(axis=0), h.T @ error + 1e-3 * weights[2], error.sum()]
                for k, g in enumerate(slopes):  # Adam
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g**2
                    weights[k] = weights[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        logits = np.tanh(x[kept_out] @ weights[0] + weights[1]) @ weights[2] + weights[3]
        if kept_out.any():
            temperature = float(min(np.geomspace(0.5, 5, 40), key=lambda t: _loss(logits / t, y[kept_out])))
    return QualityModel(vectors.astype(np.float16), centre, spread, weights[0], weights[1], weights[2], float(weights[3]), temperature)


def in_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is held out of training: a checksum of its id, taken as text, divides by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fold; null labels and ids are left out."""
    usable = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id")))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "label"])
    return fit([t if isinstance(t, str) else None for t in sample["text"]], sample["label"].tolist())


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel, text: int, name: str) -> Iterator[pa.RecordBatch]:
    encode = worker_encoder("quality features", lambda: ChunkEncoder(_codes))
    for batch in text_slices(batches, text=text):
        score = model.score(*encode(batch.column(text)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], names=[*batch.schema.names, name])


def with_score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col``: the probability, from 0 to 1, that a document is good.

    Only the text is scored.  Null texts count as empty, which have a score
    like any other text.  An earlier column of that name is replaced.
    """
    docs = docs.drop(score_col).withColumn(text_col, F.col(text_col).cast("string"))
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])
    return docs.mapInArrow(partial(_score, model=model, text=docs.columns.index(text_col), name=score_col), schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model fitted to the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_score(docs, fit_on(docs, read_table(spark, folder, "labels"))).drop("text")
    return scored.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
