-- Live rows (state 1 or 2) of the three network tables.
SELECT 'NODE' AS feature_type, node_id AS feature_id, nodecat_id AS catalog_id, state, expl_id FROM net_node WHERE state IN (1, 2)
UNION ALL SELECT 'ARC', arc_id, arccat_id, state, expl_id FROM net_arc WHERE state IN (1, 2)
UNION ALL SELECT 'CONNEC', connec_id, connecat_id, state, expl_id FROM net_connec WHERE state IN (1, 2)
