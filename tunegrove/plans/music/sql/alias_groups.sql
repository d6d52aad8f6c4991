WITH RECURSIVE links AS (
    SELECT bad_id AS here, good_id AS there FROM alias_links
    UNION
    SELECT good_id, bad_id FROM alias_links
),
reachable AS (
    SELECT here AS artist_id, here AS member FROM links
    UNION
    SELECT artist_id, there FROM reachable JOIN links ON here = member
)
SELECT artist_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY artist_id
