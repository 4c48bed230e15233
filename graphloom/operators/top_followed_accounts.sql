-- The 100 accounts with most distinct followers, ties by account text.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
f AS (SELECT account, count(DISTINCT follower_id) AS n_followers FROM toks WHERE account IS NOT NULL GROUP BY account)
SELECT CAST(row_number() OVER (ORDER BY n_followers DESC, account) AS INTEGER) AS rank, account, n_followers
FROM f ORDER BY n_followers DESC, account LIMIT 100
