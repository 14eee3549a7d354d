SELECT day, msg_partition, count(*) AS event_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(arrived_at) AS last_arrival, count(*) FILTER (arrived_at::DATE > day) AS late_events
FROM topic_events
GROUP BY day, msg_partition
