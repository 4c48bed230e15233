-- One row per follower token of every valid landed line.
WITH c AS (SELECT *, regexp_replace(line, '\r$', '') AS clean FROM follow_lines),
k AS (
  SELECT *,
    CASE WHEN strpos(clean, ',') = 0 THEN
           CASE WHEN regexp_matches(clean, '^[ \t\r\n\x0B\f]*$') THEN 'blank' ELSE 'no_comma' END
         WHEN strpos(clean, ',') = length(clean) THEN 'no_follower' ELSE 'valid' END AS status,
    regexp_replace(split_part(clean, ',', 1), '^[ \t]+|[ \t]+$', '', 'g') AS user_id,
    regexp_extract_all(split_part(clean, ',', 2), '[^ \t\r\n\x0B\f]+') AS toks
  FROM c)
SELECT line_id, file_name, line_no, user_id, unnest(toks) AS follower_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos
FROM k WHERE status = 'valid'
