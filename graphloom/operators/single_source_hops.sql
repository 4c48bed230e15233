-- Least hops from the first listed vertex to every vertex it reaches.
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency)),
source AS (SELECT id FROM (SELECT vertex_id AS id FROM (
    SELECT vertex_id, src_file, line_no, row_number() OVER (PARTITION BY vertex_id ORDER BY src_file, line_no) AS rn
    FROM adjacency) WHERE rn = 1 ORDER BY src_file, line_no, vertex_id LIMIT 10) LIMIT 1),
reach(id, hops) AS (
  SELECT id, 0 FROM source
  UNION
  SELECT e.dst, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.hops < 64)
SELECT id AS vertex_id, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY id
