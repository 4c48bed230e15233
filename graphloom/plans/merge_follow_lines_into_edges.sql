-- Landed lines (first delivery, valid) replace or extend the de-duplicated follower table.
WITH target AS (
  SELECT src_file, line_no, user_id, follower_id, followed_at FROM follow_edges
  QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY edge_id) = 1),
firsts AS (
  SELECT * FROM follow_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) = 1),
c AS (SELECT *, regexp_replace(line, '\r$', '') AS clean FROM firsts),
source AS (
  SELECT file_name AS src_file, line_no, split_part(clean, ',', 1) AS user_id, split_part(clean, ',', 2) AS follower_id, event_at AS followed_at
  FROM c WHERE strpos(clean, ',') > 0 AND strpos(clean, ',') < length(clean))
SELECT * FROM source
UNION ALL
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.src_file = t.src_file AND s.line_no = t.line_no)
