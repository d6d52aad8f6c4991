SELECT user_id, artist_id,
       CAST(sum(play_count) AS BIGINT) AS total_plays,
       count(play_id) AS reports,
       max(played_at) AS last_played_at
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM reports)
GROUP BY user_id, artist_id
