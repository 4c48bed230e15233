-- Least hops from each of the first 10 vertices to every vertex it reaches within 8 hops.
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency)),
seeds AS (SELECT vertex_id AS id FROM (
    SELECT vertex_id, src_file, line_no, row_number() OVER (PARTITION BY vertex_id ORDER BY src_file, line_no) AS rn
    FROM adjacency) WHERE rn = 1 ORDER BY src_file, line_no, vertex_id LIMIT 10),
reach(seed, id, hops) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT r.seed, e.dst, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.hops < 8)
SELECT seed, id AS vertex_id, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY seed, id
