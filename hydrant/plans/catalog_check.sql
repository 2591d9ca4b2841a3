-- Staged nodes, arcs and connecs whose catalog id is not an asset_catalog id of their type; null fails.
WITH dn AS (SELECT DISTINCT * FROM stage_node),
un AS (SELECT batch_id, id FROM dn WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1),
fn AS (SELECT dn.batch_id, dn.id, dn.nodecat_id AS catalog_id FROM dn JOIN un ON dn.batch_id = un.batch_id AND dn.id = un.id),
da AS (SELECT DISTINCT * FROM stage_arc),
ua AS (SELECT batch_id, id FROM da WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1),
fa AS (SELECT da.batch_id, da.id, da.arccat_id AS catalog_id FROM da JOIN ua ON da.batch_id = ua.batch_id AND da.id = ua.id),
dc AS (SELECT DISTINCT * FROM stage_connec),
uc AS (SELECT batch_id, id FROM dc WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1),
fc AS (SELECT dc.batch_id, dc.id, dc.connecat_id AS catalog_id FROM dc JOIN uc ON dc.batch_id = uc.batch_id AND dc.id = uc.id),
allf AS (
  SELECT 'NODE' AS feature_type, * FROM fn UNION ALL SELECT 'ARC', * FROM fa UNION ALL SELECT 'CONNEC', * FROM fc)
SELECT feature_type, batch_id, id, catalog_id, 3 AS level FROM allf a
WHERE a.catalog_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM asset_catalog c WHERE c.feature_type = a.feature_type AND c.id = a.catalog_id)
