SELECT coalesce(v1, '') AS target, count(*) AS n_messages
FROM corpus_rows
GROUP BY 1
