-- Pairs of different staged node ids of one batch with points within 0.1, with their smallest distance.
WITH p AS (SELECT DISTINCT batch_id, id, the_geom.x AS x, the_geom.y AS y FROM stage_node WHERE id IS NOT NULL AND the_geom IS NOT NULL)
SELECT a.batch_id, a.id AS id_a, b.id AS id_b, min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS dist
FROM p a JOIN p b ON a.batch_id = b.batch_id AND a.id < b.id
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.1
GROUP BY a.batch_id, a.id, b.id
