SELECT artist_id,
       CAST(row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_id)
            AS INTEGER) AS rank,
       similar_id, similarity
FROM cosines
QUALIFY rank <= 5
