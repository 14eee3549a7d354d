WITH placed AS (
    SELECT restaurant_id, city, latitude, longitude,
           quantile_disc(latitude, 0.5) OVER (PARTITION BY city) AS city_latitude,
           quantile_disc(longitude, 0.5) OVER (PARTITION BY city) AS city_longitude
    FROM restaurants
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
)
SELECT *, sin(radians(longitude)) * sin(radians(city_latitude))
          + cos(radians(longitude)) * cos(radians(city_latitude)) * cos(radians(latitude - city_longitude))
          >= cos(100 / 6371) AS swapped
FROM placed
WHERE sin(radians(latitude)) * sin(radians(city_latitude))
      + cos(radians(latitude)) * cos(radians(city_latitude)) * cos(radians(longitude - city_longitude)) < cos(100 / 6371)
