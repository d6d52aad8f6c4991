WITH played AS (
    SELECT user_id, artist_id, count(*) OVER (PARTITION BY user_id) AS artists
    FROM (SELECT DISTINCT user_id, artist_id FROM reports)
    WHERE user_id IN (SELECT user_id FROM user_factors)
),
judged AS (
    SELECT DISTINCT user_id FROM played
),
shown AS (
    SELECT 'factors' AS scorer, user_id, artist_id FROM judged JOIN model_top USING (user_id)
    UNION ALL
    SELECT 'popularity', user_id, artist_id FROM judged, popularity WHERE rank <= 5
),
totals AS (
    SELECT scorer,
           (SELECT count(*) FROM judged) AS users,
           count(artists) AS hits,
           coalesce(sum(1 / artists), 0) AS recall,
           count(DISTINCT artist_id) AS artists_shown
    FROM (VALUES ('factors'), ('popularity')) scorers (scorer)
    LEFT JOIN shown USING (scorer)
    LEFT JOIN played USING (user_id, artist_id)
    GROUP BY scorer
)
SELECT scorer, users, hits,
       hits / nullif(5 * users, 0) AS mean_precision,
       recall / nullif(users, 0) AS mean_recall,
       artists_shown
FROM totals
