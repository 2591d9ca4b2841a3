"""Column expressions that the text rules share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_runs(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` neighbouring words."""

    def runs(words: Column) -> Column:
        run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
        return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), run)).otherwise(F.array().cast("array<bigint>"))

    return let(words, runs)
