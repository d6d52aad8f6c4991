SELECT model_id, label,
       count(*) FILTER (prediction = 1) AS predicted_1,
       count(*) FILTER (prediction = 2) AS predicted_2,
       count(*) FILTER (prediction = 3) AS predicted_3,
       count(*) FILTER (prediction = 4) AS predicted_4,
       count(*) FILTER (prediction = 5) AS predicted_5,
       count(*) FILTER (prediction = 6) AS predicted_6,
       count(*) FILTER (prediction = 7) AS predicted_7
FROM checks
GROUP BY model_id, label
