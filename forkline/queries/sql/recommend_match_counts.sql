SELECT request_id, in_range, matches, least(matches, 20) AS results
FROM (
    SELECT request_id,
           (SELECT count(*) FROM restaurants r
            WHERE r.city = q.city AND r.cost <= q.budget AND r.rating >= q.min_rating) AS in_range,
           (SELECT count(*) FROM request_candidates c WHERE c.request_id = q.request_id AND c.in_range) AS matches
    FROM (SELECT DISTINCT * FROM recommend_requests) q
)
