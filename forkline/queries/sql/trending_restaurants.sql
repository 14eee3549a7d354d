WITH daily AS (
    SELECT day, city, cuisine, count(*) AS event_count
    FROM topic_events
    WHERE kind = 'recommendation' AND day IS NOT NULL AND city IS NOT NULL AND cuisine IS NOT NULL
    GROUP BY ALL
), risen AS (
    SELECT today.*, today.event_count - coalesce(earlier.event_count, 0) AS rise
    FROM daily today
    LEFT JOIN daily earlier ON earlier.day = today.day - 1 AND earlier.city = today.city AND earlier.cuisine = today.cuisine
), featured AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (PARTITION BY city, cuisine ORDER BY rating DESC, votes DESC, restaurant_id) = 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, city, cuisine)::INT AS rank_no,
       city, cuisine, event_count, rise, restaurant_id, name
FROM risen LEFT JOIN featured USING (city, cuisine)
WHERE rise > 0
QUALIFY rank_no <= 10
