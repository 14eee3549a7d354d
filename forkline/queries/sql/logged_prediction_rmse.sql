SELECT day, count(*) AS predictions, count(observed) AS compared,
       sqrt(avg(pow(predicted - observed, 2))) AS rmse, avg(abs(predicted - observed)) AS mae
FROM (SELECT *, coalesce(prediction, predicted_rating) AS predicted FROM topic_events)
LEFT JOIN (SELECT votes, cost, avg(rating) AS observed FROM restaurants GROUP BY ALL) USING (votes, cost)
WHERE kind = 'rating_prediction' AND day IS NOT NULL AND predicted IS NOT NULL
GROUP BY day
