WITH spellings AS (
    SELECT city AS spelling, count(*) FILTER (listed) AS listing_count, count(*) FILTER (NOT listed) AS event_count
    FROM (SELECT city, true AS listed FROM listings WHERE NOT is_missing(city)
          UNION ALL
          SELECT city, false FROM topic_events WHERE city IS NOT NULL)
    GROUP BY city
)
SELECT *, first_value(CASE WHEN listing_count > 0 THEN spelling END)
          OVER (PARTITION BY folded(spelling) ORDER BY listing_count DESC, spelling) AS usual_city
FROM spellings
