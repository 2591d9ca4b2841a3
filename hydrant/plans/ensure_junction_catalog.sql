-- The asset catalog with an active placeholder junction entry.
SELECT id, feature_type, type_id, CASE WHEN id = 'DXF_JUN_CAT' THEN true ELSE active END AS active, descript FROM asset_catalog
UNION ALL
SELECT 'DXF_JUN_CAT', 'NODE', 'DXF_JUN', true, NULL WHERE NOT EXISTS (SELECT 1 FROM asset_catalog WHERE id = 'DXF_JUN_CAT')
