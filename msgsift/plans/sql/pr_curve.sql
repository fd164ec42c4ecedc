WITH counted AS (
    SELECT * FROM run_scores WHERE target IN ('ham', 'spam') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
flagging AS (
    SELECT DISTINCT run_id, score AS threshold,
        dense_rank() OVER (PARTITION BY run_id ORDER BY score) - 1 AS point_no,
        count(*) FILTER (target = 'spam') OVER flagged AS tp,
        count(*) FILTER (target = 'ham') OVER flagged AS fp,
        count(*) FILTER (target = 'spam') OVER (PARTITION BY run_id) AS n_spam
    FROM counted
    WINDOW flagged AS (PARTITION BY run_id ORDER BY score DESC)
),
points AS (
    SELECT run_id, point_no, threshold, tp, fp,
        tp / (tp + fp) AS spam_precision,
        tp / greatest(n_spam, 1) AS spam_recall,
        2 * tp / greatest(tp + fp + n_spam, 1) AS spam_f1
    FROM flagging
)
SELECT * FROM points
