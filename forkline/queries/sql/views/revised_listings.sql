-- Each restaurant's latest export.
SELECT * EXCLUDE (revised_at),
       CASE WHEN revision_id IS NULL THEN 'kept'
            WHEN restaurant_id IN (SELECT restaurant_id FROM listings) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (
    SELECT * FROM listings
    UNION ALL BY NAME
    SELECT * FROM listing_revisions WHERE restaurant_id IS NOT NULL AND revised_at IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
