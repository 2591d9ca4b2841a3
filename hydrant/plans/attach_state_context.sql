-- Each distinct staged (feature_type, batch_id, id, state, state_type) with the state its type implies.
WITH r AS (
  SELECT DISTINCT 'NODE' AS feature_type, batch_id, id, state, state_type FROM stage_node
  UNION SELECT DISTINCT 'ARC', batch_id, id, state, state_type FROM stage_arc
  UNION SELECT DISTINCT 'CONNEC', batch_id, id, state, state_type FROM stage_connec)
SELECT r.*, t.state AS state_of_type, r.state = t.state AS agrees, t.state = 2 AS is_planned
FROM r LEFT JOIN value_state_type t ON t.id = r.state_type
