-- Entities whose named geometry is present, with their vertex counts.
SELECT id, batch_id, kind, layer,
  CASE kind WHEN 'point' THEN 1 WHEN 'line' THEN len(line)
            ELSE coalesce(list_sum(list_transform(polygon, lambda r: coalesce(len(r), 0))), 0) END AS n_vertices
FROM cad_entity
WHERE (kind = 'point' AND point IS NOT NULL) OR (kind = 'line' AND line IS NOT NULL) OR (kind = 'polygon' AND polygon IS NOT NULL)
