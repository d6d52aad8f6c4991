WITH bands AS (
    SELECT artist_id,
           CASE WHEN score > 0 THEN CAST(pow(10, floor(log10(score))) AS BIGINT)
                ELSE 0 END AS min_plays
    FROM artist_factors LEFT JOIN popularity USING (artist_id)
)
SELECT min_plays,
       count(DISTINCT artist_id) AS artists,
       count(DISTINCT artist_id) FILTER (user_id IS NOT NULL) AS artists_shown,
       count(user_id) AS slots,
       count(user_id) / greatest(sum(count(user_id)) OVER (), 1) AS slot_share
FROM bands LEFT JOIN model_top USING (artist_id)
GROUP BY min_plays
