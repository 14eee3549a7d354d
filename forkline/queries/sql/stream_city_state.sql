SELECT city, count(*) AS event_count, avg(rating) AS avg_rating, min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(cuisine ORDER BY event_time, msg_partition, msg_offset) AS last_cuisine,
       last(rating ORDER BY event_time, msg_partition, msg_offset) AS last_rating
FROM topic_events
WHERE kind = 'recommendation' AND city IS NOT NULL AND event_time IS NOT NULL
GROUP BY city
