-- Ascending distinct sources of every linked id.
WITH e AS (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency)
SELECT dst AS vertex_id, list_sort(list(DISTINCT src)) AS sources FROM e GROUP BY dst
