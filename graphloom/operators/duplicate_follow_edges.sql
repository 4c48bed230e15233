-- Account and follower links that occur more than once.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges)
SELECT account, follower_id, count(*) AS n_occurrences
FROM toks WHERE account IS NOT NULL GROUP BY account, follower_id HAVING count(*) >= 2
