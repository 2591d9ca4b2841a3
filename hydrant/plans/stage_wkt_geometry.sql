-- Point geometry parsed from the WKT text of each raw feature's geom field.
WITH g AS (
  SELECT path, layer, fid, trim(value, ' ') AS v FROM raw_feature_field WHERE field = 'geom'),
m AS (
  SELECT *, regexp_extract(v, '^(?i:POINT)\s*((?i:Z)?)\s*\(\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:\s+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))?\s*\)$', ['z', 'x', 'y', 'w']) AS p
  FROM g)
SELECT path, layer, fid,
  CASE WHEN p.x <> '' AND ((p.z <> '') = (p.w <> '')) THEN {'x': TRY_CAST(p.x AS DOUBLE), 'y': TRY_CAST(p.y AS DOUBLE)} END AS the_geom,
  coalesce(p.x <> '' AND ((p.z <> '') = (p.w <> '')), false) AS parsed
FROM m
