SELECT msg_partition, msg_offset, arrived_at, kind, event_time, city, cuisine, query, response, rating,
       CASE WHEN e.votes = trunc(e.votes) AND abs(e.votes) < 2 ** 53 THEN e.votes::BIGINT END AS votes,
       cost, budget, min_rating,
       CASE WHEN e.results = trunc(e.results) AND abs(e.results) < 2 ** 53 THEN e.results::BIGINT END AS results,
       prediction, predicted_rating,
       CASE WHEN e.sample_id = trunc(e.sample_id) AND abs(e.sample_id) < 2 ** 53 THEN e.sample_id::BIGINT END AS sample_id
FROM topic_events e
