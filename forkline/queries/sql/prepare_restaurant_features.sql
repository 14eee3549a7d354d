SELECT * EXCLUDE (latitude, longitude), cost / nullif(votes + 1, 0) AS cost_per_vote, rating * votes AS rating_weighted
FROM restaurants
