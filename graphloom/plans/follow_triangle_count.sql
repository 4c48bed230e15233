-- Triangles of the undirected follower graph.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
arcs AS (SELECT DISTINCT follower_id AS src, account AS dst FROM toks WHERE account IS NOT NULL AND follower_id <> account),
und AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM arcs)
SELECT count(*) AS n_triangles FROM und x JOIN und y ON x.v = y.u JOIN und z ON z.u = x.u AND z.v = y.v
