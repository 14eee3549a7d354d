SELECT city, cuisine, coalesce(asked, 0) AS demand, coalesce(listed, 0) AS supply, avg_rating,
       demand / listed AS demand_per_restaurant
FROM (SELECT city, cuisine, count(*) AS asked FROM topic_events
      WHERE kind = 'recommendation' AND city IS NOT NULL AND cuisine IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT city, cuisine, count(*) AS listed, avg(rating) AS avg_rating FROM offers GROUP BY ALL) USING (city, cuisine)
