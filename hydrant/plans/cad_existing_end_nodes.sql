-- Every network node within 0.1 of either end of a dangling drawing line.
WITH p AS (SELECT batch_id, point.x AS x, point.y AS y FROM cad_entity WHERE kind = 'point' AND point IS NOT NULL),
l AS (SELECT batch_id, id, line[1] AS s, line[-1] AS e FROM cad_entity WHERE kind = 'line' AND len(line) >= 1),
dangling AS (
  SELECT * FROM l WHERE
    NOT EXISTS (SELECT 1 FROM p WHERE p.batch_id = l.batch_id AND sqrt((p.x - l.s.x) * (p.x - l.s.x) + (p.y - l.s.y) * (p.y - l.s.y)) <= 0.01)
    OR NOT EXISTS (SELECT 1 FROM p WHERE p.batch_id = l.batch_id AND sqrt((p.x - l.e.x) * (p.x - l.e.x) + (p.y - l.e.y) * (p.y - l.e.y)) <= 0.01)),
ends AS (
  SELECT batch_id, id AS line_id, 'start' AS line_end, s.x AS x, s.y AS y FROM dangling
  UNION ALL SELECT batch_id, id, 'end', e.x, e.y FROM dangling),
pairs AS (
  SELECT en.batch_id, en.line_id, en.line_end, n.node_id, n.nodecat_id, n.state, n.expl_id, n.the_geom.x AS x, n.the_geom.y AS y,
         sqrt((en.x - n.the_geom.x) * (en.x - n.the_geom.x) + (en.y - n.the_geom.y) * (en.y - n.the_geom.y)) AS dist
  FROM ends en JOIN net_node n ON true)
SELECT * FROM pairs WHERE dist <= 0.1
