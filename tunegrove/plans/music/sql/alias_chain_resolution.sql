WITH RECURSIVE walks AS (
    SELECT bad_id, [bad_id] AS path FROM aliases
    UNION ALL
    SELECT walks.bad_id, list_append(path, step.good_id)
    FROM walks JOIN aliases step ON step.bad_id = path[-1]
    WHERE NOT list_contains(path, step.good_id)
),
ends AS (
    SELECT bad_id, path[-1] AS final_id, CAST(len(path) - 1 AS INTEGER) AS hops
    FROM walks
    WHERE path[-1] NOT IN (SELECT bad_id FROM aliases WHERE bad_id <> good_id)
)
SELECT bad_id, good_id, final_id, hops, final_id IS NULL AS loops
FROM aliases LEFT JOIN ends USING (bad_id)
