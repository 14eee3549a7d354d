SELECT day, coalesce(folded(query), 'unknown query') AS query_text, count(*) AS event_count, max(event_time) AS last_asked
FROM topic_events
WHERE kind = 'chat_query' AND day IS NOT NULL
GROUP BY ALL
