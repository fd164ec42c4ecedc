WITH counted AS (
    SELECT * FROM run_scores WHERE target IN ('ham', 'spam') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT run_id, 'actual_' || label AS actual,
    count(*) FILTER (target = label AND score < 0.5) AS pred_ham,
    count(*) FILTER (target = label AND score >= 0.5) AS pred_spam
FROM (SELECT *, unnest(['ham', 'spam']) AS label FROM counted)
GROUP BY run_id, label
