WITH counted AS (SELECT *, count(*) OVER (PARTITION BY cuisine) AS serving FROM offers)
SELECT a.cuisine AS cuisine_a, b.cuisine AS cuisine_b, count(*) AS restaurants, avg(a.rating) AS avg_rating,
       count(*) * (SELECT count(*) FROM restaurants) / (a.serving * b.serving) AS lift
FROM counted a JOIN counted b ON a.restaurant_id = b.restaurant_id AND a.cuisine < b.cuisine
GROUP BY a.cuisine, b.cuisine, a.serving, b.serving
