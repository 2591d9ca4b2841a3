-- Per delivery: rows per staged table, exact repeats, null ids and the capture time span.
WITH t AS (
  SELECT batch_id, 'n' AS k, count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS nul, min(tstamp) AS t0, max(tstamp) AS t1 FROM stage_node GROUP BY batch_id
  UNION ALL SELECT batch_id, 'a', count(*), count(*) FILTER (WHERE id IS NULL), min(tstamp), max(tstamp) FROM stage_arc GROUP BY batch_id
  UNION ALL SELECT batch_id, 'c', count(*), count(*) FILTER (WHERE id IS NULL), min(tstamp), max(tstamp) FROM stage_connec GROUP BY batch_id
  UNION ALL SELECT batch_id, 'l', count(*), count(*) FILTER (WHERE id IS NULL), NULL, NULL FROM stage_link GROUP BY batch_id),
d AS (
  SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM stage_node) GROUP BY batch_id
  UNION ALL SELECT batch_id, count(*) FROM (SELECT DISTINCT * FROM stage_arc) GROUP BY batch_id
  UNION ALL SELECT batch_id, count(*) FROM (SELECT DISTINCT * FROM stage_connec) GROUP BY batch_id
  UNION ALL SELECT batch_id, count(*) FROM (SELECT DISTINCT * FROM stage_link) GROUP BY batch_id),
rows AS (SELECT batch_id, sum(n) AS n FROM t GROUP BY batch_id),
distinct_rows AS (SELECT batch_id, sum(n) AS n FROM d GROUP BY batch_id)
SELECT t.batch_id,
  coalesce(sum(t.n) FILTER (WHERE k = 'n'), 0) AS n_nodes, coalesce(sum(t.n) FILTER (WHERE k = 'a'), 0) AS n_arcs,
  coalesce(sum(t.n) FILTER (WHERE k = 'c'), 0) AS n_connecs, coalesce(sum(t.n) FILTER (WHERE k = 'l'), 0) AS n_links,
  any_value(r.n) - any_value(dr.n) AS n_repeated, sum(t.nul) AS n_null_id, min(t0) AS first_tstamp, max(t1) AS last_tstamp
FROM t JOIN rows r ON r.batch_id = t.batch_id JOIN distinct_rows dr ON dr.batch_id = t.batch_id
GROUP BY t.batch_id
