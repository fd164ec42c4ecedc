WITH counted AS (
    SELECT * FROM run_scores WHERE target IN ('ham', 'spam') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
classes AS (
    SELECT run_id, line,
        count(*) FILTER (target = line) AS support,
        count(*) FILTER (target = line AND predicted = line) AS hits,
        hits / greatest(count(*) FILTER (predicted = line), 1) AS class_precision,
        hits / greatest(support, 1) AS class_recall,
        if(hits = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
    FROM (SELECT *, if(score >= 0.5, 'spam', 'ham') AS predicted, unnest(['ham', 'spam']) AS line FROM counted)
    GROUP BY run_id, line
)
SELECT run_id, line, class_precision, class_recall, class_f1, support
FROM classes
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(class_precision), avg(class_recall), avg(class_f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(class_precision * support) / sum(support),
    sum(class_recall * support) / sum(support), sum(class_f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
