-- Distinct staged node points whose exact position no network node occupies.
WITH p AS (SELECT DISTINCT batch_id, id, the_geom.x AS x, the_geom.y AS y FROM stage_node WHERE the_geom IS NOT NULL)
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM net_node n WHERE n.the_geom.x = p.x AND n.the_geom.y = p.y)
