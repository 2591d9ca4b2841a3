-- Live network arcs whose start or end has no live node within 0.5.
WITH a AS (SELECT arc_id, expl_id, the_geom[1] AS s, the_geom[-1] AS e FROM net_arc WHERE state IN (1, 2)),
n AS (SELECT the_geom.x AS x, the_geom.y AS y FROM net_node WHERE state IN (1, 2)),
f AS (
  SELECT arc_id, expl_id,
    s IS NULL OR NOT EXISTS (SELECT 1 FROM n WHERE sqrt((n.x - a.s.x) * (n.x - a.s.x) + (n.y - a.s.y) * (n.y - a.s.y)) <= 0.5) AS start_missing,
    e IS NULL OR NOT EXISTS (SELECT 1 FROM n WHERE sqrt((n.x - a.e.x) * (n.x - a.e.x) + (n.y - a.e.y) * (n.y - a.e.y)) <= 0.5) AS end_missing
  FROM a)
SELECT arc_id, start_missing, end_missing, expl_id FROM f WHERE start_missing OR end_missing
