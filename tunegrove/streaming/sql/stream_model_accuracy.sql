SELECT model_id,
       count(label = prediction) AS checks,
       count(*) FILTER (label = prediction) AS correct,
       count(*) - count(label = prediction) AS skipped,
       count(*) FILTER (label = prediction) / nullif(count(label = prediction), 0) AS accuracy
FROM cover_checks
GROUP BY model_id
