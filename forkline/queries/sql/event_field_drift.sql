SELECT coalesce(kind, '') AS kind, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS event_count,
       key IN ('event', 'timestamp', 'city', 'cuisine', 'rating', 'votes', 'cost', 'predicted_rating', 'query', 'response')
           AS in_schema
FROM event_members JOIN topic_events USING (msg_partition, msg_offset)
GROUP BY ALL
