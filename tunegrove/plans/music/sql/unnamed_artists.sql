SELECT artist_id,
       CASE WHEN artist_id IN (SELECT artist_id FROM catalogue)
            THEN 'empty_name' ELSE 'missing' END AS reason,
       count(DISTINCT user_id) AS listeners,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM history
WHERE artist_id NOT IN (SELECT artist_id FROM catalogue WHERE name <> '')
GROUP BY artist_id
