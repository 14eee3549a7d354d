WITH pieces AS (
    SELECT city, unnest(string_split(e.cuisine, ', ')) AS cuisine, rating
    FROM topic_events e
    WHERE kind = 'recommendation' AND city IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL
)
SELECT * FROM (SELECT city, cuisine, count(*) AS entries, avg(rating) AS avg_rating FROM pieces GROUP BY ALL)
JOIN (SELECT cuisine, count(*) AS cuisine_entries, avg(rating) AS cuisine_rating FROM pieces GROUP BY ALL) USING (cuisine)
