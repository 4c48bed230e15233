-- Linked ids that never start a line.
WITH e AS (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency)
SELECT dst AS vertex_id, count(*) AS n_in, count(DISTINCT src) AS n_sources FROM e
WHERE dst NOT IN (SELECT vertex_id FROM adjacency) GROUP BY dst
