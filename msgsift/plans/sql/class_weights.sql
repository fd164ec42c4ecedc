SELECT msg_id, v1 AS target, (v1 = 'spam')::INTEGER AS label_index,
    count(*) OVER () / (count(DISTINCT v1) OVER () * count(*) OVER (PARTITION BY v1)) AS weight
FROM corpus_rows
WHERE v1 IN ('ham', 'spam')
