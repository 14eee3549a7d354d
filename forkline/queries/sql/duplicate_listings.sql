SELECT restaurant_id, min(restaurant_id) OVER place AS first_id, count(*) OVER place AS copies,
       restaurant_id = first_id AS is_first
FROM listings
WHERE NOT (is_missing(restaurant_name) OR is_missing(city) OR is_missing(address))
WINDOW place AS (PARTITION BY folded(restaurant_name), folded(city), folded(address))
QUALIFY copies > 1
