SELECT city, count(*) AS restaurants, avg(number_in(aggregate_rating)) AS avg_rating,
       avg(number_in(average_cost_for_two)) AS avg_cost
FROM revised_listings
WHERE NOT (is_missing(restaurant_name) OR is_missing(city) OR is_missing(address)
           OR is_missing(longitude) OR is_missing(latitude) OR is_missing(cuisines))
  AND number_in(aggregate_rating) IS NOT NULL AND number_in(average_cost_for_two) IS NOT NULL AND number_in(votes) IS NOT NULL
GROUP BY city
