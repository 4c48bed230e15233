-- Rows, follows and distinct follower tokens per UTC day of the follow time.
WITH r AS (
  SELECT CAST(followed_at AS DATE) AS day,
         regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+') AS toks
  FROM follow_edges WHERE followed_at IS NOT NULL),
a AS (SELECT day, count(*) AS n_rows, sum(len(toks)) AS n_follows FROM r GROUP BY day),
b AS (SELECT day, count(DISTINCT t) AS n_followers FROM (SELECT day, unnest(toks) AS t FROM r) GROUP BY day)
SELECT a.day, a.n_rows, CAST(a.n_follows AS BIGINT) AS n_follows, coalesce(b.n_followers, 0) AS n_followers
FROM a LEFT JOIN b USING (day)
