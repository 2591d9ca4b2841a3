-- The nearest live network pipe within 15 of each distinct staged connec point, measured to its polyline.
WITH p AS (SELECT DISTINCT batch_id, id, the_geom.x AS x, the_geom.y AS y FROM stage_connec WHERE the_geom IS NOT NULL),
arcs AS (SELECT arc_id, the_geom AS g, unnest(range(1, greatest(len(the_geom) - 1, 1) + 1)) AS i FROM net_arc WHERE state IN (1, 2) AND len(the_geom) > 0),
segs AS (SELECT arc_id, g[i] AS a, g[least(i + 1, len(g))] AS b FROM arcs),
pts AS (SELECT DISTINCT x, y FROM p),
cand AS (
  SELECT pts.x, pts.y, s.arc_id, s.a, s.b, (s.b.x - s.a.x) AS dx, (s.b.y - s.a.y) AS dy FROM pts JOIN segs s
    ON least(s.a.x, s.b.x) <= pts.x + 15 AND greatest(s.a.x, s.b.x) >= pts.x - 15
   AND least(s.a.y, s.b.y) <= pts.y + 15 AND greatest(s.a.y, s.b.y) >= pts.y - 15),
t AS (
  SELECT *, CASE WHEN dx * dx + dy * dy > 0
                 THEN greatest(0.0, least(1.0, ((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS t FROM cand),
d AS (SELECT x, y, arc_id, min(sqrt((x - (a.x + t * dx)) * (x - (a.x + t * dx)) + (y - (a.y + t * dy)) * (y - (a.y + t * dy)))) AS dist FROM t GROUP BY x, y, arc_id),
best AS (SELECT x, y, arg_min(arc_id, (dist, arc_id)) AS arc_id, min(dist) AS dist FROM d WHERE dist <= 15 GROUP BY x, y)
SELECT p.batch_id, p.id, p.x, p.y, best.arc_id, best.dist FROM p LEFT JOIN best ON best.x = p.x AND best.y = p.y
