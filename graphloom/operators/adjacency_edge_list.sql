-- Distinct directed edges with the times each is listed.
SELECT src, dst, count(*) AS n_listed FROM (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency) GROUP BY src, dst
