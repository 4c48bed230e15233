-- Number of accounts per count of distinct followers.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
f AS (SELECT account, count(DISTINCT follower_id) AS n FROM toks WHERE account IS NOT NULL GROUP BY account)
SELECT n AS n_followers, count(*) AS n_accounts FROM f GROUP BY n
