-- Every message, with its text as `payload` if it is exactly one strict JSON object.
-- DuckDB's parser also takes trailing commas, NaN and infinity, which are ruled out here.
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[ \t\r\n]*\{')
                    AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
               THEN text END AS payload
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
