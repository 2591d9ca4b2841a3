"""Vectors in fixed point, so that sums and products of them are exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more count as damaged; all exact sums rely on it.
LARGEST = 1024.0


def sound_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is not null, has only finite entries (below ``LARGEST``) and the table's commonest length."""
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    sound = rows.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & usable)
    length = sound.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size(vector_col) == (length["length"] if length else 0))


def fixed_point(vectors: pa.Array, scale: int) -> np.ndarray:
    """A matrix with a row ``floor(scale * vector)`` for each of the vectors, which have one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)
