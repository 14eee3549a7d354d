SELECT restaurant_id, revision_id, revised_at::TIMESTAMP AS revised_at, number_in(aggregate_rating) AS rating,
       lag(rating) OVER (PARTITION BY restaurant_id ORDER BY revised_at NULLS FIRST, revision_id) AS previous_rating
FROM (
    SELECT * FROM listings
    UNION ALL BY NAME
    SELECT DISTINCT * FROM listing_revisions WHERE restaurant_id IS NOT NULL AND revised_at IS NOT NULL
)
WHERE rating IS NOT NULL
QUALIFY rating <> previous_rating
