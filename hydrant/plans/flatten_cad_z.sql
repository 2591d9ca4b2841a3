-- Drawing geometry with every vertex reduced to x and y.
SELECT id, kind,
  CASE WHEN point IS NULL THEN NULL ELSE {'x': point.x, 'y': point.y} END AS point,
  list_transform(line, lambda v: CASE WHEN v IS NULL THEN NULL ELSE {'x': v.x, 'y': v.y} END) AS line,
  list_transform(polygon, lambda r: list_transform(r, lambda v: CASE WHEN v IS NULL THEN NULL ELSE {'x': v.x, 'y': v.y} END)) AS polygon
FROM cad_entity
