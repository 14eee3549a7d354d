SELECT request_id, count(e.arrived_at) AS fitting_events, fitting_events > 0 AS delivered, min(e.arrived_at) AS first_arrival
FROM (SELECT DISTINCT *, date_trunc('second', requested_at::TIMESTAMP) AS asked FROM recommend_requests) q
LEFT JOIN topic_events e
    ON e.kind = 'recommendation' AND (e.city IS NOT DISTINCT FROM q.city) AND (e.budget IS NOT DISTINCT FROM q.budget)
   AND (e.min_rating IS NOT DISTINCT FROM q.min_rating) AND e.event_time BETWEEN asked AND asked + INTERVAL 60 SECOND
GROUP BY request_id
