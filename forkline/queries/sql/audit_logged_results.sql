SELECT *, logged_results > possible_results AS overstated
FROM (
    SELECT msg_partition, msg_offset, city, results AS logged_results,
           least(20, (SELECT count(*) FROM restaurants r
                      WHERE r.city = e.city AND r.cost <= e.budget AND r.rating >= e.min_rating)) AS possible_results
    FROM topic_events e
    WHERE kind = 'recommendation' AND city IS NOT NULL AND budget IS NOT NULL AND min_rating IS NOT NULL AND results IS NOT NULL
)
