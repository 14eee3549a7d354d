SELECT city, cuisine,
       row_number() OVER (PARTITION BY city, cuisine ORDER BY round(score, 9) DESC, restaurant_id)::INT AS rank_no,
       restaurant_id, score
FROM (
    SELECT *, 0.7 * rating + 0.3 * ((rank() OVER (PARTITION BY city, cuisine ORDER BY votes)
                                     + (count(*) OVER (PARTITION BY city, cuisine, votes) - 1) / 2)
                                    / count(*) OVER (PARTITION BY city, cuisine)) AS score
    FROM offers
    WHERE cost <= 1000 AND rating >= 3.5
)
QUALIFY rank_no <= 20
