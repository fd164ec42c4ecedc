WITH messages AS (
    SELECT msg_id, concat(v2, ' ', c2, ' ', c3, ' ', c4) AS text, coalesce(v1, '') AS target FROM corpus_rows
)
SELECT *, count(*) OVER (PARTITION BY text) AS n_copies
FROM messages
QUALIFY n_copies > 1
