-- All raw fields of each feature as one text map; null, '' and 'NULL' become null entries.
SELECT path, layer, fid, map_from_entries(list({'k': field, 'v': CASE WHEN value IS NULL OR value IN ('', 'NULL') THEN NULL ELSE value END})) AS attrs,
       count(*) AS n_fields
FROM raw_feature_field GROUP BY path, layer, fid
