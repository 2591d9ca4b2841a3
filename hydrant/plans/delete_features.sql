-- Network features that remain after deleting exploitation 3.
SELECT * FROM (
  SELECT 'NODE' AS feature_type, node_id AS feature_id, expl_id FROM net_node
  UNION ALL SELECT 'ARC', arc_id, expl_id FROM net_arc
  UNION ALL SELECT 'CONNEC', connec_id, expl_id FROM net_connec)
WHERE expl_id IS DISTINCT FROM 3
