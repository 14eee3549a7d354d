-- Each request with every clean listing of its city in which its cuisine is found.
SELECT request_id, budget, min_rating, r.*, cost <= budget AND rating >= min_rating AS in_range
FROM (SELECT DISTINCT * FROM recommend_requests) q JOIN restaurants r USING (city)
WHERE coalesce(q.cuisine, '') IN ('', 'All') OR try(regexp_matches(r.cuisines, q.cuisine))
