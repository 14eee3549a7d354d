WITH judged AS (
    SELECT asked, EXISTS (
        SELECT 1 FROM topic_events e
        WHERE kind = 'recommendation' AND (e.city IS NOT DISTINCT FROM q.city) AND (e.budget IS NOT DISTINCT FROM q.budget)
          AND (e.min_rating IS NOT DISTINCT FROM q.min_rating) AND event_time BETWEEN asked AND asked + INTERVAL 60 SECOND
    ) AS delivered
    FROM (SELECT DISTINCT *, date_trunc('second', requested_at::TIMESTAMP) AS asked FROM recommend_requests) q
    UNION ALL
    SELECT asked, EXISTS (
        SELECT 1 FROM topic_events e
        WHERE kind = 'rating_prediction' AND e.votes = q.votes AND e.cost = q.cost_for_two
          AND event_time BETWEEN asked AND asked + INTERVAL 60 SECOND
    )
    FROM (SELECT DISTINCT *, date_trunc('second', requested_at::TIMESTAMP) AS asked FROM prediction_requests) q
    WHERE votes IS NOT NULL AND cost_for_two IS NOT NULL
    UNION ALL
    SELECT asked, EXISTS (
        SELECT 1 FROM topic_events
        WHERE kind = 'chat_query' AND query = question AND event_time BETWEEN asked AND asked + INTERVAL 60 SECOND
    )
    FROM (SELECT *, date_trunc('second', asked_at::TIMESTAMP) AS asked FROM questions)
), slots AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, asked) AS slot, count(*) AS requests, count(*) FILTER (NOT delivered) AS lost,
           min(asked) FILTER (NOT delivered) AS first_lost, max(asked) FILTER (NOT delivered) AS last_lost
    FROM judged
    WHERE asked IS NOT NULL
    GROUP BY slot
), periods AS (
    SELECT min(first_lost) AS first_lost, max(last_lost) AS last_lost, sum(lost)::BIGINT AS lost,
           sum(requests)::BIGINT AS requests
    FROM (SELECT *, count(*) FILTER (2 * lost <= requests) OVER (ORDER BY slot) AS period FROM slots)
    WHERE 2 * lost > requests
    GROUP BY period
)
SELECT first_lost, last_lost, lost AS lost_requests, requests
FROM periods, (SELECT (sum(lost) + 1) / (sum(requests) + 2) AS usual, count(*) + 1 AS tries FROM slots)
WHERE lost > usual * requests
  AND lost * ln(lost / requests / usual) + (requests - lost) * ln(greatest(requests - lost, 1) / requests / (1 - usual))
      >= ln(tries / 0.01)
