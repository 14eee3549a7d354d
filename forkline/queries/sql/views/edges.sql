-- The edges of the listing graph.
SELECT * FROM (SELECT restaurant_id, city AS src, cuisines AS dst, number_in(aggregate_rating) AS rating FROM listings)
WHERE src <> '' AND dst <> '' AND rating IS NOT NULL
