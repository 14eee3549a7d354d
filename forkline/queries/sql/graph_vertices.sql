SELECT nullif(city, '') AS id, 'city' AS type FROM listings
UNION
SELECT nullif(cuisines, ''), 'cuisine' FROM listings
