WITH totals AS (
    SELECT CAST(make_timestamp(epoch_us(played_at)) AS DATE) AS play_date, artist_id,
           CAST(sum(play_count) AS BIGINT) AS total_plays
    FROM reports
    WHERE played_at IS NOT NULL
    GROUP BY play_date, artist_id
)
SELECT play_date,
       CAST(row_number() OVER (PARTITION BY play_date ORDER BY total_plays DESC, artist_id)
            AS INTEGER) AS rank,
       artist_id, total_plays
FROM totals
QUALIFY rank <= 5
