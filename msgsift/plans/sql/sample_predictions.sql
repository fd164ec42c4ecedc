WITH counted AS (
    SELECT * FROM run_scores WHERE target IN ('ham', 'spam') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT run_id, msg_id, v2 AS text, target AS actual, score, if(score >= 0.5, 'spam', 'ham') AS predicted
FROM counted LEFT JOIN corpus_rows USING (msg_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY msg_id) <= 10
