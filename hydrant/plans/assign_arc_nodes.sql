-- Every network arc's end nodes recomputed: the nearest live node within 0.5 of its first and last vertex.
WITH a AS (SELECT arc_id, node_1 AS s1, node_2 AS s2, the_geom[1] AS s, the_geom[-1] AS e FROM net_arc),
n AS (SELECT node_id, the_geom.x AS x, the_geom.y AS y FROM net_node WHERE state IN (1, 2)),
sp AS (SELECT a.arc_id, n.node_id, sqrt((n.x - a.s.x) * (n.x - a.s.x) + (n.y - a.s.y) * (n.y - a.s.y)) AS d FROM a JOIN n ON a.s IS NOT NULL),
ep AS (SELECT a.arc_id, n.node_id, sqrt((n.x - a.e.x) * (n.x - a.e.x) + (n.y - a.e.y) * (n.y - a.e.y)) AS d FROM a JOIN n ON a.e IS NOT NULL),
sb AS (SELECT arc_id, arg_min(node_id, (d, node_id)) AS node_1 FROM sp WHERE d <= 0.5 GROUP BY arc_id),
eb AS (SELECT arc_id, arg_min(node_id, (d, node_id)) AS node_2 FROM ep WHERE d <= 0.5 GROUP BY arc_id)
SELECT a.arc_id, sb.node_1, eb.node_2, (sb.node_1 IS NOT DISTINCT FROM a.s1) AND (eb.node_2 IS NOT DISTINCT FROM a.s2) AS stored_match
FROM a LEFT JOIN sb USING (arc_id) LEFT JOIN eb USING (arc_id)
