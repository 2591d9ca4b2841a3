"""End-to-end jobs over a folder of tables.

Each query function takes ``(spark, folder)`` and returns a DataFrame.  Some
queries have reference SQL beside them (``<query>.sql``, DuckDB dialect): a
brute-force statement of what the query returns, used by the tests.
"""

from __future__ import annotations

from importlib import import_module, resources

MODULES = ("drawings", "feature_checks", "loads", "matching", "raw_fields", "outputs", "delivery", "insights")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    from hydrant.plans import  raw_fields_sql

    for module in ( raw_fields_sql,):
        out.update(module.REFERENCE_SQL)
    return dict(sorted(out.items()))


def query_function(name: str):
    """The query function of that name in one of the job modules."""
    for mod in MODULES:
        try:
            m = import_module(f"{__name__}.{mod}")
        except ModuleNotFoundError:
            continue
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
