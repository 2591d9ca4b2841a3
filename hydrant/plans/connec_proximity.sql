-- Staged connecs within 0.1 of another staged connec of their batch, or of a live network connec.
WITH d AS (SELECT DISTINCT * FROM stage_connec),
u AS (SELECT batch_id, id FROM d WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1),
f AS (SELECT d.batch_id, d.id, d.the_geom.x AS x, d.the_geom.y AS y FROM d JOIN u ON d.batch_id = u.batch_id AND d.id = u.id WHERE d.the_geom IS NOT NULL),
staged AS (
  SELECT a.batch_id, a.id, 'connec_near_staged' AS rule, count(DISTINCT b.id) AS n_matches
  FROM f a JOIN f b ON a.batch_id = b.batch_id AND a.id <> b.id
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.1
  GROUP BY a.batch_id, a.id),
network AS (
  SELECT a.batch_id, a.id, 'connec_near_network' AS rule, count(DISTINCT n.connec_id) AS n_matches
  FROM f a JOIN net_connec n ON n.state IN (1, 2)
  WHERE sqrt((a.x - n.the_geom.x) * (a.x - n.the_geom.x) + (a.y - n.the_geom.y) * (a.y - n.the_geom.y)) <= 0.1
  GROUP BY a.batch_id, a.id)
SELECT batch_id, id, rule, n_matches, 2 AS level FROM staged
UNION ALL
SELECT batch_id, id, rule, n_matches, 2 AS level FROM network
