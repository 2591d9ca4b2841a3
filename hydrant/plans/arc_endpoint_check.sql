-- Staged arc ends with no live network node within 0.5; null or empty geometry breaks both rules.
WITH d AS (SELECT DISTINCT * FROM stage_arc),
u AS (SELECT batch_id, id FROM d WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1),
f AS (SELECT d.* FROM d JOIN u ON d.batch_id = u.batch_id AND d.id = u.id),
ends AS (
  SELECT batch_id, id, 'arc_start_unmatched' AS rule, the_geom[1] AS p FROM f
  UNION ALL
  SELECT batch_id, id, 'arc_end_unmatched' AS rule, the_geom[-1] AS p FROM f),
live AS (SELECT the_geom.x AS x, the_geom.y AS y FROM net_node WHERE state IN (1, 2))
SELECT batch_id, id, rule, 2 AS level FROM ends e
WHERE e.p IS NULL OR NOT EXISTS (
  SELECT 1 FROM live n WHERE sqrt((e.p.x - n.x) * (e.p.x - n.x) + (e.p.y - n.y) * (e.p.y - n.y)) <= 0.5)
