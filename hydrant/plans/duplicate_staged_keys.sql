-- Null ids, and ids held by two or more distinct rows of one batch, in every staged table.
WITH n AS (SELECT 'NODE' AS feature_type, batch_id, id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM stage_node) GROUP BY batch_id, id),
a AS (SELECT 'ARC' AS feature_type, batch_id, id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM stage_arc) GROUP BY batch_id, id),
c AS (SELECT 'CONNEC' AS feature_type, batch_id, id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM stage_connec) GROUP BY batch_id, id),
l AS (SELECT 'LINK' AS feature_type, batch_id, id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM stage_link) GROUP BY batch_id, id)
SELECT feature_type, batch_id, id, n_rows, 3 AS level
FROM (SELECT * FROM n UNION ALL SELECT * FROM a UNION ALL SELECT * FROM c UNION ALL SELECT * FROM l)
WHERE id IS NULL OR n_rows >= 2
