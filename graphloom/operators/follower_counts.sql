-- Follows and distinct follower tokens per followed account.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges)
SELECT account, count(*) AS n_follows, count(DISTINCT follower_id) AS n_followers
FROM toks WHERE account IS NOT NULL GROUP BY account
