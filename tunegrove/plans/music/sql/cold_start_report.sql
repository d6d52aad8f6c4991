WITH flagged AS (
    SELECT *,
           user_id IN (SELECT user_id FROM history) AS user_known,
           artist_id IN (SELECT artist_id FROM history) AS artist_known
    FROM reports
),
cases (user_known, artist_known) AS (
    VALUES (true, true), (true, false), (false, true), (false, false)
)
SELECT user_known, artist_known,
       count(play_id) AS reports,
       count(DISTINCT user_id) AS users,
       count(DISTINCT artist_id) AS artists,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS total_plays,
       count(play_id) / greatest((SELECT count(*) FROM flagged), 1) AS share
FROM cases LEFT JOIN flagged USING (user_known, artist_known)
GROUP BY user_known, artist_known
