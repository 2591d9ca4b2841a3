-- First and last vertex of every staged arc with a vertex.
SELECT DISTINCT * FROM (
  SELECT batch_id, id, 'start' AS line_end, the_geom[1].x AS x, the_geom[1].y AS y FROM stage_arc WHERE len(the_geom) >= 1
  UNION ALL
  SELECT batch_id, id, 'end', the_geom[-1].x, the_geom[-1].y FROM stage_arc WHERE len(the_geom) >= 1)
