WITH counted AS (
    SELECT * FROM run_scores WHERE target IN ('ham', 'spam') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
ranked AS (
    SELECT *, avg((target = 'spam')::INTEGER) OVER (PARTITION BY run_id ORDER BY score DESC) AS spam_share FROM counted
)
SELECT run_id, count(*) AS n, count(*) FILTER (target = 'spam') AS n_spam,
    coalesce(avg(spam_share) FILTER (target = 'spam'), 0) AS pr_auc
FROM ranked
GROUP BY run_id
