-- One search round: seeds at depth 0, their out-neighbours at depth 1 under the smallest seed.
WITH edges AS (SELECT DISTINCT src, dst FROM (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency)),
listed AS (SELECT DISTINCT vertex_id AS id FROM adjacency),
seeds AS (SELECT vertex_id AS id FROM (
    SELECT vertex_id, src_file, line_no, row_number() OVER (PARTITION BY vertex_id ORDER BY src_file, line_no) AS rn
    FROM adjacency) WHERE rn = 1 ORDER BY src_file, line_no, vertex_id LIMIT 10),
offers AS (SELECT e.dst AS id, min(s.id) AS centroid FROM seeds s JOIN edges e ON e.src = s.id
           WHERE e.dst NOT IN (SELECT id FROM seeds) GROUP BY e.dst),
best AS (SELECT id, id AS centroid, 0 AS depth FROM seeds UNION ALL SELECT id, centroid, 1 FROM offers)
SELECT coalesce(l.id, b.id) AS vertex_id, b.centroid, CAST(b.depth AS INTEGER) AS depth FROM listed l FULL JOIN best b ON l.id = b.id
