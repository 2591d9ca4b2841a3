-- The nearest live connec within 0.1 of each staged link's first vertex (lowest id on ties).
WITH d AS (SELECT DISTINCT * FROM stage_link),
u AS (SELECT batch_id, id FROM d WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1),
f AS (SELECT d.batch_id, d.id, d.the_geom[1] AS p FROM d JOIN u ON d.batch_id = u.batch_id AND d.id = u.id),
pairs AS (
  SELECT f.batch_id, f.id, c.connec_id,
         sqrt((f.p.x - c.the_geom.x) * (f.p.x - c.the_geom.x) + (f.p.y - c.the_geom.y) * (f.p.y - c.the_geom.y)) AS dist
  FROM f JOIN net_connec c ON c.state IN (1, 2) AND c.the_geom.x BETWEEN f.p.x - 1 AND f.p.x + 1 AND c.the_geom.y BETWEEN f.p.y - 1 AND f.p.y + 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY dist, connec_id) AS rn FROM pairs WHERE dist <= 0.1)
SELECT f.batch_id, f.id, r.connec_id, r.dist, CASE WHEN r.connec_id IS NULL THEN 2 END AS level
FROM f LEFT JOIN ranked r ON r.batch_id = f.batch_id AND r.id = f.id AND r.rn = 1
