"""Lazy access to the tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hydrant.operators.checks import checked_columns, checked_rows
from hydrant.operators.features import BY_NAME, StoredRows, features
from hydrant.sources.tables import read_table


def checked_features(staged: DataFrame, ft: str) -> DataFrame:
    """The features of a staged table with the columns that checks read."""
    return features(staged, checked_columns(staged, BY_NAME[ft]))


class Tables:
    """The network, staging and lookup tables of a folder, each read once on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}
        self._derived: dict[object, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def memo(self, key, build):
        """A derived DataFrame built once per folder view, so one plan reuses it instead of rebuilding it."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    @cached_property
    def network(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in ("net_node", "net_arc", "net_connec")}

    def stored_rows(self, ft: str) -> StoredRows:
        """The distinct rows of a staged table that checks read, written once for all steps of a job."""
        return self.memo(("rows", ft), lambda: checked_rows(self.staged[ft], BY_NAME[ft]))

    @cached_property
    def features(self) -> "_LazyFeatures":
        """Checkable features of each staged table, built on first use and shared by every rule of a plan."""
        return _LazyFeatures(self)

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        """Staged tables keyed by feature type."""
        return {"NODE": self["stage_node"], "ARC": self["stage_arc"], "CONNEC": self["stage_connec"], "LINK": self["stage_link"]}


class _LazyFeatures(dict):
    """Feature DataFrames keyed by feature type, with the columns that checks read, each built the first time it is asked for."""

    def __init__(self, tables: Tables):
        super().__init__()
        self._tables = tables

    def __missing__(self, ft: str) -> DataFrame:
        self[ft] = checked_features(self._tables.staged[ft], ft)
        return self[ft]

    def store(self) -> None:
        """Take the features from rows that are written once, for jobs that read them in more than one step."""
        for ft in self._tables.staged:
            self[ft] = self._tables.stored_rows(ft).features

    def get(self, ft, default=None):
        return self[ft] if ft in self._tables.staged else default

    def __contains__(self, ft) -> bool:
        return ft in self._tables.staged

    def __bool__(self) -> bool:
        return True

    def __iter__(self):
        return iter(self._tables.staged)

    def __len__(self) -> int:
        return len(self._tables.staged)

    def keys(self):
        return list(self._tables.staged)

    def items(self):
        return [(ft, self[ft]) for ft in self._tables.staged]

    def values(self):
        return [self[ft] for ft in self._tables.staged]
