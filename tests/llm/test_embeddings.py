"""Whitening and hard negatives on small made-up vectors, against plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrant.llm.hard_negatives import hard_negatives, strassen

# Columns that the operators use themselves come along.
SCHEMA = "vec_id long, embedding array<float>, label int, n int, component string, window_id string, score double"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "c", "w", 0.5) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    entries = random.normal(size=(150, 6)) @ random.normal(size=(6, 6)) / 4
    entries[50:60] = entries[50]  # ties
    return [(i, [float(np.float32(c)) for c in v], i % 3) for i, v in enumerate(entries)]


@pytest.fixture(scope="module")
def damaged():
    """Made-up rows that no operator may use."""
    return [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1), (904, [1.0], 1), (905, [], 1)]


def test_strassen_is_exact():
    random = np.random.default_rng(2)
    for m, k, n in ((1, 1, 1), (33, 65, 70), (100, 64, 129), (70, 0, 70)):
        for high in (10, 1 << 28):
            a, b = random.integers(-high, high, (m, k)), random.integers(-high, high, (k, n))
            assert np.array_equal(strassen(a, b), a @ b)


def plain_negatives(rows):
    ids, labels = np.array([i for i, _, _ in rows]), np.array([label for _, _, label in rows])
    fixed, out = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64), set()
    for i in np.flatnonzero(ids % 10 == 0):
        score = fixed @ fixed[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            window = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out |= {(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(window[:5], 1)}
    return out


def test_hard_negatives(spark, vectors, damaged):
    unlabelled = [(910, vectors[0][1], None), (None, vectors[0][1], 1)]
    rows = table(spark, [*vectors, *damaged, *unlabelled, vectors[10], vectors[20]])
    found = {tuple(r) for r in hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()}
    assert found == plain_negatives(vectors) and len(found) > 100


def test_hard_negatives_without_partners(spark, vectors, damaged):
    for rows in ([], damaged, [vectors[0]], [vectors[0], vectors[1]], vectors[1:9]):
        assert hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).count() == 0
