SELECT msg_partition, msg_offset, event, timestamp, city, cuisine, rating, votes, cost, predicted_rating, query, response
FROM event_fields
