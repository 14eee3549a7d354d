-- The clean listings.
SELECT * FROM (
    SELECT restaurant_id, restaurant_name AS name, city, cuisines,
           number_in(l.aggregate_rating) AS rating, number_in(l.average_cost_for_two) AS cost,
           number_in(l.votes) AS votes, number_in(l.latitude) AS latitude, number_in(l.longitude) AS longitude
    FROM listings l
    WHERE NOT (is_missing(l.restaurant_name) OR is_missing(l.city) OR is_missing(l.address)
               OR is_missing(l.longitude) OR is_missing(l.latitude) OR is_missing(l.cuisines))
)
WHERE rating IS NOT NULL AND cost IS NOT NULL AND votes IS NOT NULL
