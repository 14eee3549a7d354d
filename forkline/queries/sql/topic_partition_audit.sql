SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps, count(*) - count(payload) AS invalid,
       count(payload) - count(DISTINCT payload) AS resent,
       count(*) FILTER (arrived_at > event_time + INTERVAL 1 HOUR) AS late, count(*) FILTER (arrived_at < event_time) AS early
FROM (SELECT msg_partition, msg_offset, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
      FROM topic_messages)
LEFT JOIN topic_events USING (msg_partition, msg_offset)
GROUP BY msg_partition
