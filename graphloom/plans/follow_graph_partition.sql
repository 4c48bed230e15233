-- Cluster sizes around the 10 most-followed numeric accounts, searching from account to follower.
WITH RECURSIVE toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
kept AS (
  SELECT CAST(account AS BIGINT) AS src, CAST(follower_id AS BIGINT) AS dst FROM toks
  WHERE account IS NOT NULL AND regexp_matches(account, '^(0|[1-9][0-9]*)$') AND regexp_matches(follower_id, '^(0|[1-9][0-9]*)$')
    AND TRY_CAST(account AS BIGINT) IS NOT NULL AND TRY_CAST(follower_id AS BIGINT) IS NOT NULL),
edges AS (SELECT DISTINCT src, dst FROM kept),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
seeds AS (SELECT src AS id FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 10),
reach(id, centroid, depth) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, r.centroid, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.depth < 8),
best AS (SELECT id, centroid FROM reach QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth, centroid) = 1)
SELECT b.centroid, count(*) AS n_vertices FROM vertices v LEFT JOIN best b USING (id) GROUP BY b.centroid
