"""Path helpers shared by the file sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_scheme(p: str) -> str:
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            return p[len(prefix) :]
    return p


def relative_path(uri: str, root: str) -> str:
    """``uri`` relative to ``root`` (both may carry a ``file:`` scheme); unchanged when outside it."""
    u, r = _strip_scheme(uri), _strip_scheme(root).rstrip("/")
    if u.startswith(r + "/"):
        return u[len(r) + 1 :]
    return u


def relative_column(uri: Column, root: str) -> Column:
    """A column of URIs relative to ``root``, like ``relative_path``."""
    return F.substring_index(uri, _strip_scheme(root).rstrip("/") + "/", -1)
