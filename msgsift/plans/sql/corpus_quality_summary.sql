WITH messages AS (
    SELECT msg_id, concat(v2, ' ', c2, ' ', c3, ' ', c4) AS text, coalesce(v1, '') AS target FROM corpus_rows
),
marked AS (
    SELECT text, count(*) OVER same_text > 1 AS repeated, count(DISTINCT target) OVER same_text > 1 AS conflicting
    FROM messages
    WINDOW same_text AS (PARTITION BY text)
)
SELECT count(*) AS n_rows,
    count(*) FILTER (regexp_full_match(text, '[\t-\r\x1c-\x20\x85\p{Z}]*')) AS n_blank,
    n_blank = 0 AS blank_check_passed,
    count(*) FILTER (repeated) AS n_duplicate_rows,
    count(DISTINCT text) FILTER (conflicting) AS n_conflict_texts,
    count(*) FILTER (conflicting) AS n_conflict_rows
FROM marked
