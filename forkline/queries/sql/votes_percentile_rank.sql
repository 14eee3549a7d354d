SELECT restaurant_id, city, votes,
       (rank() OVER (ORDER BY votes) + (count(*) OVER (PARTITION BY votes) - 1) / 2) / count(*) OVER () AS overall_pct,
       (rank() OVER (PARTITION BY city ORDER BY votes) + (count(*) OVER (PARTITION BY city, votes) - 1) / 2)
       / count(*) OVER (PARTITION BY city) AS city_pct
FROM restaurants
