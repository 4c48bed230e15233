-- Listed vertices per out-degree, 0 included.
WITH d AS (SELECT vertex_id, sum(coalesce(len(adjacent), 0)) AS out_degree FROM adjacency GROUP BY vertex_id)
SELECT CAST(out_degree AS BIGINT) AS out_degree, count(*) AS n_vertices FROM d GROUP BY out_degree
