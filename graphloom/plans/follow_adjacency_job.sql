-- Distinct followers of every account, ascending, where both ids are plain decimal numbers fitting 64 bits.
WITH c AS (SELECT regexp_replace(line, '\r$', '') AS clean FROM follow_lines),
t AS (
  SELECT regexp_replace(split_part(clean, ',', 1), '^[ \t]+|[ \t]+$', '', 'g') AS account,
    unnest(regexp_extract_all(split_part(clean, ',', 2), '[^ \t\r\n\x0B\f]+')) AS follower
  FROM c WHERE strpos(clean, ',') > 0 AND strpos(clean, ',') < length(clean)),
n AS (
  SELECT TRY_CAST(account AS BIGINT) AS vertex_id, TRY_CAST(follower AS BIGINT) AS neighbor
  FROM t WHERE regexp_full_match(account, '0|[1-9][0-9]*') AND regexp_full_match(follower, '0|[1-9][0-9]*'))
SELECT vertex_id, list_sort(list(DISTINCT neighbor)) AS adjacent
FROM n WHERE vertex_id IS NOT NULL AND neighbor IS NOT NULL GROUP BY vertex_id
