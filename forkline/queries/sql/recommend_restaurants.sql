SELECT request_id, rank_no, restaurant_id, name, rating, cost, votes, votes_pct, score, rank_no <= 15 AS shown
FROM ranked_matches
WHERE rank_no <= 20
