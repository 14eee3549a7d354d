WITH located AS (
    SELECT * FROM restaurants WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), pairs AS (
    SELECT a.restaurant_id, b.restaurant_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                                         + cos(radians(a.latitude)) * cos(radians(b.latitude))
                                           * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM located a JOIN located b ON a.city = b.city AND a.restaurant_id <> b.restaurant_id
)
SELECT restaurant_id,
       row_number() OVER (PARTITION BY restaurant_id ORDER BY round(distance_km, 6), neighbour_id)::INT AS rank_no,
       neighbour_id, distance_km
FROM pairs
WHERE distance_km <= 2
QUALIFY rank_no <= 3
