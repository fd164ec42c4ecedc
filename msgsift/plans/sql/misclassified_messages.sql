WITH counted AS (
    SELECT * FROM run_scores WHERE target IN ('ham', 'spam') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
judged AS (
    SELECT run_id, msg_id, score, coalesce(run_configs.threshold, 0.5) AS cut,
        target = 'spam' AS spam, score >= cut AS flagged
    FROM counted LEFT JOIN run_configs USING (run_id)
)
SELECT msg_id, v2 AS text, count(*) AS n_runs,
    count(*) FILTER (NOT spam AND flagged) AS n_false_positive,
    count(*) FILTER (spam AND NOT flagged) AS n_false_negative,
    avg(score) AS mean_score
FROM judged LEFT JOIN corpus_rows USING (msg_id)
GROUP BY msg_id, v2
HAVING bool_or(spam <> flagged)
