-- Pairs of nodes with follow arcs both ways.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
arcs AS (SELECT DISTINCT follower_id AS src, account AS dst FROM toks WHERE account IS NOT NULL AND follower_id <> account)
SELECT a.src AS account_a, a.dst AS account_b
FROM arcs a JOIN arcs b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
