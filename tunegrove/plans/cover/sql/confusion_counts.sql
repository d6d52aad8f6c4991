SELECT model_id, label, prediction, count(*) AS checks FROM checks GROUP BY ALL
