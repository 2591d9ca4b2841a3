-- Point layers that are no NODE catalog id and line layers that are no ARC catalog id, per batch.
SELECT batch_id, kind, layer, count(*) AS n_entities FROM cad_entity e
WHERE layer IS NOT NULL AND (
  (kind = 'point' AND NOT EXISTS (SELECT 1 FROM asset_catalog c WHERE c.feature_type = 'NODE' AND c.id = e.layer))
  OR (kind = 'line' AND NOT EXISTS (SELECT 1 FROM asset_catalog c WHERE c.feature_type = 'ARC' AND c.id = e.layer)))
GROUP BY batch_id, kind, layer
