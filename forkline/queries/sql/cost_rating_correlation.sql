SELECT city, count(*) AS restaurants,
       CASE WHEN count(DISTINCT cost) > 1 AND count(DISTINCT rating) > 1 THEN round(corr(cost, rating), 9) END AS cost_corr,
       CASE WHEN count(DISTINCT votes) > 1 AND count(DISTINCT rating) > 1 THEN round(corr(votes, rating), 9) END AS votes_corr
FROM restaurants
GROUP BY city
