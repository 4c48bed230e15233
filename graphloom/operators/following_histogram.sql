-- Number of follower tokens per follow count.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
counts AS (SELECT follower_id, count(*) AS n FROM toks GROUP BY follower_id)
SELECT n AS n_following, count(*) AS n_users FROM counts GROUP BY n
