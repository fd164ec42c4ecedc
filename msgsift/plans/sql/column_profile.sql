SELECT 'msg_id' AS column_name, 0 AS column_no, 'bigint' AS data_type, count(*) AS n_rows, count(msg_id) AS n_non_null
FROM corpus_rows
UNION ALL SELECT 'v1', 1, 'string', count(*), count(v1) FROM corpus_rows
UNION ALL SELECT 'v2', 2, 'string', count(*), count(v2) FROM corpus_rows
UNION ALL SELECT 'c2', 3, 'string', count(*), count(c2) FROM corpus_rows
UNION ALL SELECT 'c3', 4, 'string', count(*), count(c3) FROM corpus_rows
UNION ALL SELECT 'c4', 5, 'string', count(*), count(c4) FROM corpus_rows
