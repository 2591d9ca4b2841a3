-- One row per group of drawing lines with the same batch and x, y vertex list.
WITH l AS (
  SELECT batch_id, id, layer, list_transform(line, lambda v: {'x': v.x + 0.0, 'y': v.y + 0.0}) AS xy
  FROM cad_entity WHERE kind = 'line' AND line IS NOT NULL)
SELECT batch_id, min(id) AS id, arg_min(layer, id) AS layer, count(*) AS n_copies, len(xy) AS n_vertices
FROM l GROUP BY batch_id, xy
