WITH counted AS (
    SELECT * FROM run_scores WHERE target IN ('ham', 'spam') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
judged AS (
    SELECT run_id, msg_id, score, coalesce(run_configs.threshold, 0.5) AS cut,
        target = 'spam' AS spam, score >= cut AS flagged
    FROM counted LEFT JOIN run_configs USING (run_id)
),
decided AS (
    SELECT *, spam = (score >= 0.5) AS correct FROM judged
)
SELECT run_id, cut AS threshold, count(*) AS n,
    count(*) FILTER (NOT spam AND NOT flagged) AS tn,
    count(*) FILTER (NOT spam AND flagged) AS fp,
    count(*) FILTER (spam AND NOT flagged) AS fn,
    count(*) FILTER (spam AND flagged) AS tp,
    count_if(correct) / n AS accuracy,
    tp / greatest(tp + fp, 1) AS spam_precision,
    tp / greatest(tp + fn, 1) AS spam_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS spam_f1,
    (
        (tp + fn) * 2 * count_if(correct AND spam) / greatest(tp + fn + count_if(score >= 0.5), 1)
        + (tn + fp) * 2 * count_if(correct AND NOT spam) / greatest(tn + fp + count_if(score < 0.5), 1)
    ) / n AS weighted_f1
FROM decided
GROUP BY run_id, cut
