-- Number of follower tokens per count of distinct accounts followed.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
d AS (SELECT follower_id, count(DISTINCT account) AS n FROM toks WHERE account IS NOT NULL GROUP BY follower_id)
SELECT n AS n_accounts_followed, count(*) AS n_users FROM d GROUP BY n
