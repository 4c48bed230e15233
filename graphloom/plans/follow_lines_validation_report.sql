-- Lines and follow tokens per landed file and status.
WITH c AS (SELECT *, regexp_replace(line, '\r$', '') AS clean FROM follow_lines),
k AS (
  SELECT *,
    CASE WHEN strpos(clean, ',') = 0 THEN
           CASE WHEN regexp_matches(clean, '^[ \t\r\n\x0B\f]*$') THEN 'blank' ELSE 'no_comma' END
         WHEN strpos(clean, ',') = length(clean) THEN 'no_follower' ELSE 'valid' END AS status,
    regexp_replace(split_part(clean, ',', 1), '^[ \t]+|[ \t]+$', '', 'g') AS user_id,
    regexp_extract_all(split_part(clean, ',', 2), '[^ \t\r\n\x0B\f]+') AS toks
  FROM c)
SELECT file_name, status, count(*) AS n_lines, CAST(sum(CASE WHEN status = 'valid' THEN len(toks) ELSE 0 END) AS BIGINT) AS n_follows
FROM k GROUP BY file_name, status
