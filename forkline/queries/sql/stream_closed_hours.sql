WITH on_time AS (SELECT * FROM topic_events WHERE arrived_at BETWEEN event_time AND event_time + INTERVAL 1 HOUR)
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(kind, '') AS kind, count(*) AS event_count
FROM on_time
WHERE date_trunc('hour', event_time) + INTERVAL 2 HOUR <= (SELECT max(event_time) FROM on_time)
GROUP BY ALL
