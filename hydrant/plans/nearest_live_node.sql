-- The nearest live network node within 0.5 of each distinct staged node point (lowest id on ties).
WITH p AS (SELECT DISTINCT batch_id, id, the_geom.x AS x, the_geom.y AS y FROM stage_node WHERE the_geom IS NOT NULL),
pairs AS (
  SELECT p.batch_id, p.id, p.x, p.y, n.node_id,
         sqrt((p.x - n.the_geom.x) * (p.x - n.the_geom.x) + (p.y - n.the_geom.y) * (p.y - n.the_geom.y)) AS dist
  FROM p JOIN net_node n ON n.state IN (1, 2)),
best AS (
  SELECT batch_id, id, x, y, arg_min(node_id, (dist, node_id)) AS node_id, min(dist) AS dist
  FROM pairs WHERE dist <= 0.5 GROUP BY batch_id, id, x, y)
SELECT p.batch_id, p.id, p.x, p.y, b.node_id, b.dist
FROM p LEFT JOIN best b ON b.batch_id = p.batch_id AND b.id IS NOT DISTINCT FROM p.id AND b.x = p.x AND b.y = p.y
