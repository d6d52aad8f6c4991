WITH positives AS (
    SELECT user_id, score, count(*) AS weight
    FROM reports LEFT JOIN popularity USING (artist_id)
    GROUP BY user_id, score
),
negatives AS (
    SELECT user_id, score, count(*) AS weight
    FROM (
        SELECT user_id, artist_id FROM (SELECT DISTINCT user_id FROM reports), artist_pool
        EXCEPT
        SELECT user_id, artist_id FROM reports
    )
    LEFT JOIN popularity USING (artist_id)
    GROUP BY user_id, score
),
pairs AS (
    SELECT user_id,
           sum(p.weight * n.weight) AS total,
           coalesce(sum(p.weight * n.weight) FILTER (p.score > n.score), 0) AS correct
    FROM positives p JOIN negatives n USING (user_id)
    GROUP BY user_id
)
SELECT user_id,
       reported AS positives,
       CAST(total // reported AS BIGINT) AS negatives,
       CAST(correct AS BIGINT) AS correct_pairs,
       correct / total AS auc
FROM pairs JOIN (SELECT user_id, count(*) AS reported FROM reports GROUP BY user_id) USING (user_id)
