SELECT request_id, count(restaurant_id) AS candidates,
       min(cost) FILTER (rating >= q.min_rating) AS needed_budget, max(rating) FILTER (cost <= q.budget) AS reachable_rating
FROM (SELECT DISTINCT * FROM recommend_requests) q LEFT JOIN request_candidates USING (request_id)
WHERE q.city IS NOT NULL AND q.budget IS NOT NULL AND NOT isnan(q.min_rating)
GROUP BY request_id
HAVING count(*) FILTER (in_range) = 0
