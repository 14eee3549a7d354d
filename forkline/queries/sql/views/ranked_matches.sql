-- Each request's matches in the recommender's order.
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, restaurant_id)::INT AS rank_no
FROM (
    SELECT *, (rank() OVER (PARTITION BY request_id ORDER BY votes) + (count(*) OVER (PARTITION BY request_id, votes) - 1) / 2)
              / count(*) OVER (PARTITION BY request_id) AS votes_pct,
           0.7 * rating + 0.3 * votes_pct AS score
    FROM request_candidates
    WHERE in_range
)
