SELECT day, count(*) AS event_count, count(predicted) AS value_count,
       avg(predicted) AS avg_prediction, min(predicted) AS min_prediction, max(predicted) AS max_prediction
FROM (SELECT *, coalesce(prediction, predicted_rating) AS predicted FROM topic_events)
WHERE kind = 'rating_prediction' AND day IS NOT NULL
GROUP BY day
