-- Incoming edges, distinct sources and listing flag of every linked id.
WITH e AS (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency),
listed AS (SELECT DISTINCT vertex_id FROM adjacency)
SELECT e.dst AS vertex_id, count(*) AS n_in, count(DISTINCT e.src) AS n_sources,
       bool_or(l.vertex_id IS NOT NULL) AS listed
FROM e LEFT JOIN listed l ON l.vertex_id = e.dst GROUP BY e.dst
