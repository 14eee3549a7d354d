SELECT msg_partition, msg_offset, payload, max(msg_offset) OVER (PARTITION BY msg_partition) + 1 AS next_offset
FROM message_texts
QUALIFY payload IS NOT NULL
