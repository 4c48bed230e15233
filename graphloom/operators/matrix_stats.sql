-- Profile of each stored matrix.
WITH loaded AS (
  SELECT matrix, count(*) AS n_rows_loaded, count(*) FILTER (WHERE v IS NULL) AS n_null_values
  FROM matrix_entries WHERE matrix IN ('M', 'N') GROUP BY matrix),
cells AS (SELECT matrix, i, j, sum(v) AS v FROM matrix_entries WHERE v IS NOT NULL AND matrix IN ('M', 'N') GROUP BY matrix, i, j),
c AS (
  SELECT matrix, count(*) AS n_cells, count(DISTINCT i) AS n_row_ids, count(DISTINCT j) AS n_col_ids,
         max(i) AS max_i, max(j) AS max_j, count(*) FILTER (WHERE v = 0) AS n_zero_cells, sqrt(sum(v * v)) AS frobenius
  FROM cells GROUP BY matrix)
SELECT l.matrix, l.n_rows_loaded, l.n_null_values, coalesce(c.n_cells, 0) AS n_cells, coalesce(c.n_row_ids, 0) AS n_row_ids,
       coalesce(c.n_col_ids, 0) AS n_col_ids, c.max_i, c.max_j, coalesce(c.n_zero_cells, 0) AS n_zero_cells,
       coalesce(c.frobenius, 0.0) AS frobenius
FROM loaded l LEFT JOIN c USING (matrix)
