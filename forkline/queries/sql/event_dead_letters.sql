SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN m.payload IS NULL THEN 'not_object'
            WHEN kind IS NULL THEN 'no_event'
            WHEN kind NOT IN ('recommendation', 'rating_prediction', 'chat_query') THEN 'unknown_event'
            WHEN event_time IS NULL THEN 'no_time' END AS reason,
       msg_value
FROM message_texts m LEFT JOIN topic_events USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
