SELECT msg_partition, msg_offset, city, cuisine, rating, coalesce(in_city, 0) AS city_restaurants, city_rating,
       coalesce(serving, 0) AS cuisine_restaurants, cuisine_rating
FROM topic_events
LEFT JOIN (SELECT city, count(*) AS in_city, avg(rating) AS city_rating FROM restaurants GROUP BY ALL) USING (city)
LEFT JOIN (SELECT city, cuisine, count(*) AS serving, avg(rating) AS cuisine_rating FROM offers GROUP BY ALL)
    USING (city, cuisine)
WHERE kind = 'recommendation'
