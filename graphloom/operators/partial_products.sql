-- Every product of an M entry and an N entry meeting on the shared index.
WITH e AS (SELECT * FROM matrix_entries WHERE v IS NOT NULL),
m AS (SELECT * FROM e WHERE matrix = 'M'), n AS (SELECT * FROM e WHERE matrix = 'N')
SELECT m.entry_id AS m_entry_id, n.entry_id AS n_entry_id, m.i, n.j, m.v * n.v AS v
FROM m JOIN n ON m.j = n.i
