SELECT model_id,
       CAST(sum(labelled) AS BIGINT) AS checks,
       sum(correct) / sum(labelled) AS accuracy,
       sum(labelled * 2 * correct / (labelled + predicted)) / sum(labelled) AS weighted_f1
FROM class_tallies
GROUP BY model_id
