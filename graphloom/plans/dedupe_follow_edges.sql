-- One row per file line: the delivery with the smallest edge_id.
SELECT edge_id, user_id, follower_id, src_file, line_no, followed_at FROM follow_edges
QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY edge_id) = 1
