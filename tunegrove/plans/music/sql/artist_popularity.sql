SELECT artist_id,
       CAST(sum(play_count) AS BIGINT) AS total_plays,
       count(*) AS play_rows,
       count(DISTINCT user_id) AS listeners,
       row_number() OVER (ORDER BY sum(play_count) DESC, artist_id) AS rank
FROM history
GROUP BY artist_id
