-- The first 10 distinct vertices of every file.
WITH f AS (SELECT src_file, vertex_id, min(line_no) AS line_no FROM adjacency GROUP BY src_file, vertex_id)
SELECT src_file, CAST(rank AS INTEGER) AS rank, vertex_id FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY line_no, vertex_id) AS rank FROM f) WHERE rank <= 10
