-- Drawing points with a network node of any state within 0.01: how many, and the nearest (lowest id on ties).
WITH p AS (SELECT batch_id, id, layer, point.x AS x, point.y AS y FROM cad_entity WHERE kind = 'point' AND point IS NOT NULL),
pairs AS (
  SELECT p.*, n.node_id, sqrt((p.x - n.the_geom.x) * (p.x - n.the_geom.x) + (p.y - n.the_geom.y) * (p.y - n.the_geom.y)) AS dist
  FROM p JOIN net_node n ON true),
hits AS (SELECT * FROM pairs WHERE dist <= 0.01)
SELECT batch_id, id, layer, x, y, count(*) AS n_nodes, arg_min(node_id, (dist, node_id)) AS nearest_node_id
FROM hits GROUP BY batch_id, id, layer, x, y
