SELECT day, coalesce(city, 'unknown city') AS city, cuisine, count(*) AS event_count, coalesce(sum(results), 0) AS total_results
FROM topic_events
WHERE kind = 'recommendation' AND day IS NOT NULL
GROUP BY ALL
