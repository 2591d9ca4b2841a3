-- Exit of each staged link's last vertex: the nearest live arc within 0.1 (to its polyline), else the nearest live connec.
WITH d AS (SELECT DISTINCT * FROM stage_link),
u AS (SELECT batch_id, id FROM d WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1),
f AS (SELECT d.batch_id, d.id, d.the_geom[-1] AS p FROM d JOIN u ON d.batch_id = u.batch_id AND d.id = u.id),
arcs AS (SELECT arc_id, the_geom AS g, unnest(range(1, greatest(len(the_geom) - 1, 1) + 1)) AS i FROM net_arc WHERE state IN (1, 2) AND len(the_geom) > 0),
segs AS (SELECT arc_id, g[i] AS a, g[least(i + 1, len(g))] AS b FROM arcs),
seg_d AS (
  SELECT f.batch_id, f.id, s.arc_id, s.a, s.b, f.p,
         (s.b.x - s.a.x) AS dx, (s.b.y - s.a.y) AS dy
  FROM f JOIN segs s ON f.p.x BETWEEN least(s.a.x, s.b.x) - 1 AND greatest(s.a.x, s.b.x) + 1 AND f.p.y BETWEEN least(s.a.y, s.b.y) - 1 AND greatest(s.a.y, s.b.y) + 1),
seg_t AS (
  SELECT *, CASE WHEN dx * dx + dy * dy > 0
                 THEN greatest(0.0, least(1.0, ((p.x - a.x) * dx + (p.y - a.y) * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS t
  FROM seg_d),
arc_pairs AS (
  SELECT batch_id, id, arc_id,
         min(sqrt((p.x - (a.x + t * dx)) * (p.x - (a.x + t * dx)) + (p.y - (a.y + t * dy)) * (p.y - (a.y + t * dy)))) AS dist
  FROM seg_t GROUP BY batch_id, id, arc_id),
arc_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY dist, arc_id) AS rn FROM arc_pairs WHERE dist <= 0.1) WHERE rn = 1),
con_pairs AS (
  SELECT f.batch_id, f.id, c.connec_id,
         sqrt((f.p.x - c.the_geom.x) * (f.p.x - c.the_geom.x) + (f.p.y - c.the_geom.y) * (f.p.y - c.the_geom.y)) AS dist
  FROM f JOIN net_connec c ON c.state IN (1, 2) AND c.the_geom.x BETWEEN f.p.x - 1 AND f.p.x + 1 AND c.the_geom.y BETWEEN f.p.y - 1 AND f.p.y + 1),
con_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY dist, connec_id) AS rn FROM con_pairs WHERE dist <= 0.1) WHERE rn = 1)
SELECT f.batch_id, f.id,
       CASE WHEN a.arc_id IS NOT NULL THEN 'ARC' WHEN c.connec_id IS NOT NULL THEN 'CONNEC' END AS exit_type,
       coalesce(a.arc_id, c.connec_id) AS exit_id,
       CASE WHEN a.arc_id IS NOT NULL THEN a.dist ELSE c.dist END AS exit_dist,
       CASE WHEN a.arc_id IS NULL AND c.connec_id IS NULL THEN 2 END AS level
FROM f LEFT JOIN arc_best a ON a.batch_id = f.batch_id AND a.id = f.id
       LEFT JOIN con_best c ON c.batch_id = f.batch_id AND c.id = f.id
