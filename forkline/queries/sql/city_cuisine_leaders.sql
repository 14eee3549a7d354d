SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(avg_rating, 9) DESC, listed DESC, cuisine)::INT AS rank_no,
       cuisine, listed AS restaurants, avg_rating, overall_rating
FROM (SELECT city, cuisine, count(*) AS listed, avg(rating) AS avg_rating FROM offers GROUP BY ALL)
JOIN (SELECT cuisine, avg(rating) AS overall_rating FROM offers GROUP BY ALL) USING (cuisine)
QUALIFY rank_no <= 5
