-- Unknown drawing layers per batch and kind, as a sorted comma-separated list.
WITH u AS (
  SELECT DISTINCT batch_id, kind, layer FROM cad_entity e
  WHERE layer IS NOT NULL AND (
    (kind = 'point' AND NOT EXISTS (SELECT 1 FROM asset_catalog c WHERE c.feature_type = 'NODE' AND c.id = e.layer))
    OR (kind = 'line' AND NOT EXISTS (SELECT 1 FROM asset_catalog c WHERE c.feature_type = 'ARC' AND c.id = e.layer))))
SELECT batch_id, kind, count(*) AS n_layers, string_agg(layer, ', ' ORDER BY layer COLLATE "binary") AS layers FROM u GROUP BY batch_id, kind
