-- Drawing lines whose start or end has no drawing point of the same batch within 0.01.
WITH p AS (SELECT batch_id, point.x AS x, point.y AS y FROM cad_entity WHERE kind = 'point' AND point IS NOT NULL),
l AS (SELECT batch_id, id, layer, line[1] AS s, line[-1] AS e FROM cad_entity WHERE kind = 'line' AND len(line) >= 1),
flags AS (
  SELECT l.batch_id, l.id, l.layer,
    NOT EXISTS (SELECT 1 FROM p WHERE p.batch_id = l.batch_id AND sqrt((p.x - l.s.x) * (p.x - l.s.x) + (p.y - l.s.y) * (p.y - l.s.y)) <= 0.01) AS start_missing,
    NOT EXISTS (SELECT 1 FROM p WHERE p.batch_id = l.batch_id AND sqrt((p.x - l.e.x) * (p.x - l.e.x) + (p.y - l.e.y) * (p.y - l.e.y)) <= 0.01) AS end_missing
  FROM l)
SELECT * FROM flags WHERE start_missing OR end_missing
