-- Every message with its fields as text.
SELECT msg_partition, msg_offset, any_value(arrived_at) AS arrived_at, any_value(payload) AS payload,
       max(e.text) FILTER (key = 'event') AS event,
       max(e.text) FILTER (key = 'timestamp') AS timestamp,
       max(e.text) FILTER (key = 'city') AS city,
       max(e.text) FILTER (key = 'cuisine') AS cuisine,
       max(e.text) FILTER (key = 'rating') AS rating,
       max(e.text) FILTER (key = 'votes') AS votes,
       max(e.text) FILTER (key = 'cost') AS cost,
       max(e.text) FILTER (key = 'predicted_rating') AS predicted_rating,
       max(e.text) FILTER (key = 'query') AS query,
       max(e.text) FILTER (key = 'response') AS response,
       max(e.text) FILTER (key = 'budget') AS budget,
       max(e.text) FILTER (key = 'min_rating') AS min_rating,
       max(e.text) FILTER (key = 'results') AS results,
       max(e.text) FILTER (key = 'prediction') AS prediction,
       max(e.text) FILTER (key = 'sample_id') AS sample_id
FROM message_texts LEFT JOIN event_members e USING (msg_partition, msg_offset)
GROUP BY msg_partition, msg_offset
