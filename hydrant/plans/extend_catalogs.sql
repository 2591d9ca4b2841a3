-- The asset catalog plus one entry per unknown point layer (NODE) and line layer (ARC) of the drawings.
SELECT id, feature_type, type_id, active, descript FROM asset_catalog
UNION ALL
SELECT DISTINCT layer, 'NODE', 'JUNCTION', true, NULL FROM cad_entity e
WHERE kind = 'point' AND layer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM asset_catalog c WHERE c.feature_type = 'NODE' AND c.id = e.layer)
UNION ALL
SELECT DISTINCT layer, 'ARC', 'PIPE', true, NULL FROM cad_entity e
WHERE kind = 'line' AND layer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM asset_catalog c WHERE c.feature_type = 'ARC' AND c.id = e.layer)
