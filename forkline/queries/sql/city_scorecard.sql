SELECT city, count(*) AS restaurants, count(*) FILTER (rating = 0) AS unrated, avg(rating) AS avg_rating,
       CASE WHEN sum(votes) > 0 THEN sum(rating * votes) / sum(votes) END AS weighted_rating,
       median(cost) AS median_cost,
       (SELECT count(DISTINCT cuisine) FROM offers WHERE offers.city = r.city) AS cuisine_count,
       first(name ORDER BY rating DESC, restaurant_id) AS best_name,
       first(name ORDER BY cost, restaurant_id) AS cheapest_name,
       first(name ORDER BY votes DESC, restaurant_id) AS popular_name
FROM restaurants r
GROUP BY city
