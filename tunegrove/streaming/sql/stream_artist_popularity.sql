SELECT artist_id,
       count(*) AS reports,
       CAST(sum(play_count) AS BIGINT) AS total_plays,
       max(played_at) AS last_played_at
FROM reports
GROUP BY artist_id
