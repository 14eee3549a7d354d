SELECT restaurant_id,
       CASE WHEN NOT is_missing(restaurant_name) THEN restaurant_name END AS name,
       CASE WHEN NOT is_missing(l.city) THEN l.city END AS city,
       CASE WHEN NOT is_missing(l.cuisines) THEN l.cuisines END AS cuisines,
       number_in(aggregate_rating) AS rating, number_in(average_cost_for_two) AS cost, number_in(l.votes) AS votes,
       number_in(l.latitude) AS latitude, number_in(l.longitude) AS longitude
FROM listings l
WHERE NOT is_missing(aggregate_rating)
