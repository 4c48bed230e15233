-- The first 10 distinct vertices in line order.
SELECT CAST(row_number() OVER (ORDER BY src_file, line_no, vertex_id) AS INTEGER) AS rank, vertex_id FROM (
  SELECT vertex_id, src_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY vertex_id ORDER BY src_file, line_no) AS rn FROM adjacency) WHERE rn = 1
  ORDER BY src_file, line_no, vertex_id LIMIT 10)
