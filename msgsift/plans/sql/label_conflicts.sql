WITH messages AS (
    SELECT msg_id, concat(v2, ' ', c2, ' ', c3, ' ', c4) AS text, coalesce(v1, '') AS target FROM corpus_rows
)
SELECT text, count(DISTINCT target) AS n_labels, count(*) AS n_rows
FROM messages
GROUP BY text
HAVING n_labels > 1
