WITH messages AS (
    SELECT msg_id, concat(v2, ' ', c2, ' ', c3, ' ', c4) AS text, coalesce(v1, '') AS target FROM corpus_rows
)
SELECT min(msg_id) AS msg_id, any_value(target) AS target, text, count(*) AS n_copies
FROM messages
WHERE NOT regexp_full_match(text, '[\t-\r\x1c-\x20\x85\p{Z}]*')
GROUP BY text
HAVING count(DISTINCT messages.target) = 1
