-- Non-null coded values of staged features outside their configured domain; nulls and columns without a domain pass.
WITH vals AS (
  SELECT 'NODE' AS feature_type, batch_id, id, column_name, value FROM (
    UNPIVOT (SELECT batch_id, id, CAST(epa_type AS VARCHAR) AS epa_type, CAST(expl_id AS VARCHAR) AS expl_id, CAST(state AS VARCHAR) AS state, CAST(state_type AS VARCHAR) AS state_type, CAST(function_type AS VARCHAR) AS function_type, CAST(category_type AS VARCHAR) AS category_type, CAST(workcat_id AS VARCHAR) AS workcat_id, CAST(sector_id AS VARCHAR) AS sector_id, CAST(dma_id AS VARCHAR) AS dma_id, CAST(presszone_id AS VARCHAR) AS presszone_id, CAST(dqa_id AS VARCHAR) AS dqa_id, CAST(minsector_id AS VARCHAR) AS minsector_id, CAST(workcat_id_end AS VARCHAR) AS workcat_id_end, CAST(workcat_id_plan AS VARCHAR) AS workcat_id_plan, CAST(buildercat_id AS VARCHAR) AS buildercat_id, CAST(ownercat_id AS VARCHAR) AS ownercat_id, CAST(fluid_type AS VARCHAR) AS fluid_type, CAST(location_type AS VARCHAR) AS location_type, CAST(muni_id AS VARCHAR) AS muni_id, CAST(postcode AS VARCHAR) AS postcode, CAST(soilcat_id AS VARCHAR) AS soilcat_id
             FROM (SELECT d.* FROM (SELECT DISTINCT * FROM stage_node) d JOIN (SELECT batch_id, id FROM (SELECT DISTINCT * FROM stage_node) WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1) u ON d.batch_id = u.batch_id AND d.id = u.id))
    ON epa_type, expl_id, state, state_type, function_type, category_type, workcat_id, sector_id, dma_id, presszone_id, dqa_id, minsector_id, workcat_id_end, workcat_id_plan, buildercat_id, ownercat_id, fluid_type, location_type, muni_id, postcode, soilcat_id INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'ARC' AS feature_type, batch_id, id, column_name, value FROM (
    UNPIVOT (SELECT batch_id, id, CAST(epa_type AS VARCHAR) AS epa_type, CAST(expl_id AS VARCHAR) AS expl_id, CAST(state AS VARCHAR) AS state, CAST(state_type AS VARCHAR) AS state_type, CAST(function_type AS VARCHAR) AS function_type, CAST(category_type AS VARCHAR) AS category_type, CAST(workcat_id AS VARCHAR) AS workcat_id, CAST(sector_id AS VARCHAR) AS sector_id, CAST(dma_id AS VARCHAR) AS dma_id, CAST(presszone_id AS VARCHAR) AS presszone_id, CAST(dqa_id AS VARCHAR) AS dqa_id, CAST(minsector_id AS VARCHAR) AS minsector_id, CAST(workcat_id_end AS VARCHAR) AS workcat_id_end, CAST(workcat_id_plan AS VARCHAR) AS workcat_id_plan, CAST(buildercat_id AS VARCHAR) AS buildercat_id, CAST(ownercat_id AS VARCHAR) AS ownercat_id, CAST(fluid_type AS VARCHAR) AS fluid_type, CAST(location_type AS VARCHAR) AS location_type, CAST(muni_id AS VARCHAR) AS muni_id, CAST(postcode AS VARCHAR) AS postcode, CAST(soilcat_id AS VARCHAR) AS soilcat_id
             FROM (SELECT d.* FROM (SELECT DISTINCT * FROM stage_arc) d JOIN (SELECT batch_id, id FROM (SELECT DISTINCT * FROM stage_arc) WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1) u ON d.batch_id = u.batch_id AND d.id = u.id))
    ON epa_type, expl_id, state, state_type, function_type, category_type, workcat_id, sector_id, dma_id, presszone_id, dqa_id, minsector_id, workcat_id_end, workcat_id_plan, buildercat_id, ownercat_id, fluid_type, location_type, muni_id, postcode, soilcat_id INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'CONNEC' AS feature_type, batch_id, id, column_name, value FROM (
    UNPIVOT (SELECT batch_id, id, CAST(epa_type AS VARCHAR) AS epa_type, CAST(expl_id AS VARCHAR) AS expl_id, CAST(state AS VARCHAR) AS state, CAST(state_type AS VARCHAR) AS state_type, CAST(function_type AS VARCHAR) AS function_type, CAST(category_type AS VARCHAR) AS category_type, CAST(workcat_id AS VARCHAR) AS workcat_id, CAST(sector_id AS VARCHAR) AS sector_id, CAST(dma_id AS VARCHAR) AS dma_id, CAST(presszone_id AS VARCHAR) AS presszone_id, CAST(dqa_id AS VARCHAR) AS dqa_id, CAST(minsector_id AS VARCHAR) AS minsector_id, CAST(workcat_id_end AS VARCHAR) AS workcat_id_end, CAST(workcat_id_plan AS VARCHAR) AS workcat_id_plan, CAST(buildercat_id AS VARCHAR) AS buildercat_id, CAST(ownercat_id AS VARCHAR) AS ownercat_id, CAST(fluid_type AS VARCHAR) AS fluid_type, CAST(location_type AS VARCHAR) AS location_type, CAST(muni_id AS VARCHAR) AS muni_id, CAST(postcode AS VARCHAR) AS postcode, CAST(soilcat_id AS VARCHAR) AS soilcat_id
             FROM (SELECT d.* FROM (SELECT DISTINCT * FROM stage_connec) d JOIN (SELECT batch_id, id FROM (SELECT DISTINCT * FROM stage_connec) WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1) u ON d.batch_id = u.batch_id AND d.id = u.id))
    ON epa_type, expl_id, state, state_type, function_type, category_type, workcat_id, sector_id, dma_id, presszone_id, dqa_id, minsector_id, workcat_id_end, workcat_id_plan, buildercat_id, ownercat_id, fluid_type, location_type, muni_id, postcode, soilcat_id INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'LINK' AS feature_type, batch_id, id, column_name, value FROM (
    UNPIVOT (SELECT batch_id, id, CAST(expl_id AS VARCHAR) AS expl_id, CAST(state AS VARCHAR) AS state
             FROM (SELECT d.* FROM (SELECT DISTINCT * FROM stage_link) d JOIN (SELECT batch_id, id FROM (SELECT DISTINCT * FROM stage_link) WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) = 1) u ON d.batch_id = u.batch_id AND d.id = u.id))
    ON expl_id, state INTO NAME column_name VALUE value)),
dom AS (SELECT DISTINCT feature_type, column_name FROM value_domain),
allowed AS (SELECT DISTINCT feature_type, column_name, value FROM value_domain WHERE value IS NOT NULL)
SELECT v.feature_type, v.batch_id, v.id, v.column_name, v.value, v.column_name IN ('expl_id', 'state', 'state_type') AS mandatory
FROM vals v JOIN dom ON dom.feature_type = v.feature_type AND dom.column_name = v.column_name
WHERE v.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM allowed a WHERE a.feature_type = v.feature_type AND a.column_name = v.column_name AND a.value = v.value)
