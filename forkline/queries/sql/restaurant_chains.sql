SELECT chain, count(*) AS restaurants, count(DISTINCT city) AS cities, avg(nullif(rating, 0)) AS avg_rating,
       first(city ORDER BY round(local_rating, 9) DESC, city) FILTER (local_rating IS NOT NULL) AS best_city
FROM (SELECT *, folded(name) AS chain, avg(nullif(rating, 0)) OVER (PARTITION BY chain, city) AS local_rating FROM restaurants)
GROUP BY chain
HAVING cities >= 2
