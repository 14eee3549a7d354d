WITH cities AS (SELECT city, count(*) AS listed, avg(rating) AS avg_rating FROM restaurants GROUP BY city)
SELECT city, listed AS restaurants, listed / sum(listed) OVER () AS share, avg_rating,
       CASE WHEN row_number() OVER by_size <= 10 THEN row_number() OVER by_size END::INT AS size_rank,
       row_number() OVER (ORDER BY round(avg_rating, 9) DESC, city) = 1 AS is_top_city,
       (SELECT cuisines FROM restaurants GROUP BY cuisines ORDER BY count(*) DESC, cuisines LIMIT 1) AS common_cuisines,
       (SELECT max(rating) FROM restaurants) AS max_rating
FROM cities
WINDOW by_size AS (ORDER BY listed DESC, city)
