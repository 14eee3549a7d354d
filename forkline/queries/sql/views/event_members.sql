-- The top-level members of each valid message; of a repeated key, the last.
SELECT msg_partition, msg_offset, member.key, member.type, member.value ->> '$' AS text
FROM (SELECT * FROM message_texts WHERE payload IS NOT NULL), json_each(payload) AS member
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
