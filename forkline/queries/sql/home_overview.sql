WITH ranked AS (
    SELECT 'top_rated' AS section, row_number() OVER (ORDER BY rating DESC, restaurant_id)::INT AS rank_no, *
    FROM restaurants
    UNION ALL
    SELECT 'most_popular', row_number() OVER (ORDER BY votes DESC, restaurant_id)::INT, * FROM restaurants
)
SELECT * EXCLUDE (latitude, longitude),
       (SELECT count(DISTINCT city) FROM restaurants) AS city_count,
       (SELECT count(*) FROM restaurants) AS restaurant_count,
       (SELECT round_even(avg(rating), 2) FROM restaurants) AS avg_rating
FROM ranked
WHERE rank_no <= 10
