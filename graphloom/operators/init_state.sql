-- Merged neighbour lists in line order; seeds are their own centroid at depth 0.
WITH seeds AS (SELECT vertex_id AS id FROM (
    SELECT vertex_id, src_file, line_no, row_number() OVER (PARTITION BY vertex_id ORDER BY src_file, line_no) AS rn
    FROM adjacency) WHERE rn = 1 ORDER BY src_file, line_no, vertex_id LIMIT 10),
merged AS (SELECT vertex_id, flatten(list(coalesce(adjacent, []) ORDER BY src_file, line_no)) AS adjacent FROM adjacency GROUP BY vertex_id)
SELECT m.vertex_id, m.adjacent, s.id AS centroid, CASE WHEN s.id IS NOT NULL THEN 0 END::INTEGER AS depth
FROM merged m LEFT JOIN seeds s ON s.id = m.vertex_id
