-- For each distinct staged connec point: is any network connec (any state) within 0.1, and how many.
WITH p AS (SELECT DISTINCT batch_id, id, the_geom.x AS x, the_geom.y AS y FROM stage_connec WHERE the_geom IS NOT NULL),
cnt AS (
  SELECT p.batch_id, p.id, p.x, p.y, count(c.connec_id) AS n_near
  FROM p LEFT JOIN net_connec c
    ON sqrt((p.x - c.the_geom.x) * (p.x - c.the_geom.x) + (p.y - c.the_geom.y) * (p.y - c.the_geom.y)) <= 0.1
  GROUP BY p.batch_id, p.id, p.x, p.y)
SELECT batch_id, id, x, y, n_near > 0 AS near, n_near FROM cnt
