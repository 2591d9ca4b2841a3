-- One network arc per group of drawing lines with a layer and the same batch and x, y vertex list.
WITH l AS (
  SELECT batch_id, id, layer, list_transform(line, lambda v: {'x': v.x + 0.0, 'y': v.y + 0.0}) AS xy
  FROM cad_entity WHERE kind = 'line' AND len(line) >= 1 AND layer IS NOT NULL),
g AS (SELECT batch_id, xy, min(id) AS id, arg_min(layer, id) AS layer FROM l GROUP BY batch_id, xy)
SELECT batch_id || ':' || id AS arc_id, batch_id, layer AS arccat_id, (SELECT state FROM value_state_type WHERE id = 2) AS state,
       2 AS state_type, 'WK-2026-0001' AS workcat_id, TIMESTAMP '2026-01-01 00:00:00' AS builtdate, xy AS the_geom
FROM g
