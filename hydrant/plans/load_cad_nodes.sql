-- Drawing points with a layer and no network node within 0.01, as network nodes.
WITH p AS (SELECT batch_id, id, layer, point.x AS x, point.y AS y FROM cad_entity WHERE kind = 'point' AND point IS NOT NULL AND layer IS NOT NULL),
st AS (SELECT state FROM value_state_type WHERE id = 2)
SELECT batch_id || ':' || id AS node_id, batch_id, layer AS nodecat_id, (SELECT state FROM st) AS state, 2 AS state_type,
       'WK-2026-0001' AS workcat_id, TIMESTAMP '2026-01-01 00:00:00' AS builtdate, {'x': x, 'y': y} AS the_geom
FROM p WHERE NOT EXISTS (
  SELECT 1 FROM net_node n WHERE sqrt((p.x - n.the_geom.x) * (p.x - n.the_geom.x) + (p.y - n.the_geom.y) * (p.y - n.the_geom.y)) <= 0.01)
