-- Jaccard overlap of follower sets among the 1000 most-followed accounts, top 5 each.
WITH toks AS (
  SELECT nullif(regexp_replace(user_id, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'), '') AS account,
         unnest(regexp_extract_all(coalesce(follower_id, ''), '[^ \t\r\n\x0B\f]+')) AS follower_id
  FROM follow_edges),
f AS (SELECT DISTINCT account, follower_id FROM toks WHERE account IS NOT NULL),
sizes AS (SELECT account, count(*) AS n FROM f GROUP BY account),
top AS (SELECT * FROM sizes ORDER BY n DESC, account LIMIT 1000),
pf AS (SELECT f.* FROM f JOIN top USING (account)),
sh AS (SELECT a.account AS a, b.account AS b, count(*) AS shared FROM pf a JOIN pf b ON a.follower_id = b.follower_id AND a.account <> b.account GROUP BY a.account, b.account),
sc AS (SELECT sh.a, sh.b, sh.shared, sh.shared / (ta.n + tb.n - sh.shared) AS jaccard FROM sh JOIN top ta ON ta.account = sh.a JOIN top tb ON tb.account = sh.b)
SELECT a AS account, CAST(rank AS INTEGER) AS rank, b AS similar, shared, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS rank FROM sc) WHERE rank <= 5
