-- The valid messages with typed fields.
SELECT msg_partition, msg_offset, arrived_at::TIMESTAMP AS arrived_at, payload, lower(event) AS kind,
       CASE WHEN number_in(f.timestamp) >= 0 AND number_in(f.timestamp) < 253402300800
            THEN make_timestamp(floor(number_in(f.timestamp))::BIGINT * 1000000)
            WHEN regexp_full_match(f.timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f.timestamp >= '0001'
            THEN try_strptime(f.timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time,
       event_time::DATE AS day, city, cuisine, query, response,
       number_in(f.rating) AS rating, number_in(f.votes) AS votes, number_in(f.cost) AS cost,
       number_in(f.budget) AS budget, number_in(f.min_rating) AS min_rating, number_in(f.results) AS results,
       number_in(f.prediction) AS prediction, number_in(f.predicted_rating) AS predicted_rating,
       number_in(f.sample_id) AS sample_id
FROM event_fields f
WHERE payload IS NOT NULL
