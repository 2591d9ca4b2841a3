-- Node proposals of the drawing check: DUPLICATED points, NEW junction positions, EXISTS nodes at loose ends.
WITH p AS (SELECT batch_id, id, point.x AS x, point.y AS y FROM cad_entity WHERE kind = 'point' AND point IS NOT NULL),
l AS (SELECT batch_id, id, line[1] AS s, line[-1] AS e FROM cad_entity WHERE kind = 'line' AND len(line) >= 1),
dangling AS (
  SELECT * FROM l WHERE
    NOT EXISTS (SELECT 1 FROM p WHERE p.batch_id = l.batch_id AND sqrt((p.x - l.s.x) * (p.x - l.s.x) + (p.y - l.s.y) * (p.y - l.s.y)) <= 0.01)
    OR NOT EXISTS (SELECT 1 FROM p WHERE p.batch_id = l.batch_id AND sqrt((p.x - l.e.x) * (p.x - l.e.x) + (p.y - l.e.y) * (p.y - l.e.y)) <= 0.01)),
ends AS (
  SELECT batch_id, id, 'start' AS line_end, s.x + 0.0 AS x, s.y + 0.0 AS y FROM dangling
  UNION ALL SELECT batch_id, id, 'end', e.x + 0.0, e.y + 0.0 FROM dangling)
SELECT batch_id, 'DUPLICATED' AS tag, id AS entity_id, NULL::VARCHAR AS line_end, NULL::VARCHAR AS node_id, x, y FROM p
WHERE EXISTS (SELECT 1 FROM net_node n WHERE sqrt((p.x - n.the_geom.x) * (p.x - n.the_geom.x) + (p.y - n.the_geom.y) * (p.y - n.the_geom.y)) <= 0.01)
UNION ALL
SELECT DISTINCT batch_id, 'NEW', NULL, NULL, NULL, x, y FROM ends en
WHERE NOT EXISTS (SELECT 1 FROM net_node n WHERE sqrt((en.x - n.the_geom.x) * (en.x - n.the_geom.x) + (en.y - n.the_geom.y) * (en.y - n.the_geom.y)) <= 0.1)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.batch_id = en.batch_id AND p.x = en.x AND p.y = en.y)
UNION ALL
SELECT en.batch_id, 'EXISTS', en.id, en.line_end, n.node_id, n.the_geom.x, n.the_geom.y FROM ends en JOIN net_node n
  ON sqrt((en.x - n.the_geom.x) * (en.x - n.the_geom.x) + (en.y - n.the_geom.y) * (en.y - n.the_geom.y)) <= 0.1
