"""Reference SQL (DuckDB) for binding raw GeoPackage fields to typed staging columns."""

from __future__ import annotations

# Known raw fields and their staging types.
_FIELDS = (
    ("id", "text"), ("nodecat_id", "text"), ("connecat_id", "text"), ("customer_code", "text"), ("streetname", "text"), ("observ", "text"),
    ("state", "SMALLINT"), ("state_type", "SMALLINT"), ("expl_id", "INTEGER"), ("sector_id", "INTEGER"), ("dma_id", "INTEGER"),
    ("muni_id", "INTEGER"), ("postnumber", "INTEGER"), ("elevation", "double"), ("undelete", "bool"), ("publish", "bool"),
    ("builtdate", "timestamp"), ("geom", "point"),
)
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_POINT = rf"^(?i:POINT)\s*((?i:Z)?)\s*\(\s*({_NUM})\s+({_NUM})(?:\s+({_NUM}))?\s*\)$"
_DATE_DASH = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?"
_DATE_SLASH = r"[0-9]{4}/[0-9]{2}/[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?"


def _nulled(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL OR {v} IN ('', 'NULL') THEN NULL ELSE {v} END)"


def _convert(v: str, kind: str) -> str:
    n = _nulled(v)
    t = f"trim({n}, ' ')"
    if kind == "text":
        return n
    if kind in ("SMALLINT", "INTEGER"):
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST(ltrim({t}, '+') AS {kind}) END)"
    if kind == "double":
        return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"
    if kind == "bool":
        return f"(CASE WHEN lower({t}) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower({t}) IN ('false', 'f', 'no', 'n', '0') THEN false END)"
    if kind == "timestamp":
        return (
            f"(CASE WHEN regexp_full_match({t}, '{_DATE_DASH}') OR regexp_full_match({t}, '{_DATE_SLASH}') "
            f"THEN TRY_CAST(substr(replace({t}, '/', '-'), 1, 19) AS TIMESTAMP) END)"
        )
    if kind == "point":
        p = f"regexp_extract({t}, '{_POINT}', ['z', 'x', 'y', 'w'])"
        ok = f"({p}.x <> '' AND (({p}.z <> '') = ({p}.w <> '')))"
        return f"(CASE WHEN {ok} THEN {{'x': TRY_CAST({p}.x AS DOUBLE), 'y': TRY_CAST({p}.y AS DOUBLE)}} END)"
    raise ValueError(kind)


_PIVOT = ", ".join(f"max(CASE WHEN field = '{f}' THEN value END) AS raw_{f}" for f, _ in _FIELDS)
_TYPED = ", ".join(f"{_convert('raw_' + f, k)} AS {'the_geom' if f == 'geom' else f}" for f, k in _FIELDS)

CONFORM_RAW_FEATURES = f"""
SELECT path, layer, fid, {_TYPED}
FROM (SELECT path, layer, fid, {_PIVOT} FROM raw_feature_field GROUP BY path, layer, fid)
"""

_BAD = " OR ".join(f"(field = '{f}' AND {_convert('value', k)} IS NULL)" for f, k in _FIELDS if k != "text")
_KNOWN = ", ".join(f"'{f}'" for f, _ in _FIELDS)

RAW_VALUE_FINDINGS = f"""
SELECT path, layer, fid, field, value, 'bad_value' AS kind, 3 AS level FROM raw_feature_field
WHERE field IN ({_KNOWN}) AND {_nulled('value')} IS NOT NULL AND ({_BAD})
UNION ALL
SELECT DISTINCT path, layer, NULL::BIGINT, field, NULL::VARCHAR, 'unknown_field', 2 FROM raw_feature_field WHERE field NOT IN ({_KNOWN})
"""

REFERENCE_SQL = {"conform_raw_features": CONFORM_RAW_FEATURES, "raw_value_findings": RAW_VALUE_FINDINGS}
