WITH pieces AS (
    SELECT CASE WHEN NOT is_missing(l.city) THEN l.city END AS city,
           unnest(string_split(cuisines, ', ')) AS cuisine, number_in(aggregate_rating) AS rating
    FROM listings l
    WHERE number_in(aggregate_rating) IS NOT NULL AND NOT is_missing(votes) AND NOT is_missing(cuisines)
), grouped AS (
    SELECT 'city_cuisine' AS section, city, cuisine, count(*) AS entries, avg(rating) AS avg_rating
    FROM pieces WHERE city IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'popularity', NULL, cuisine, count(*), avg(rating) FROM pieces GROUP BY ALL
    UNION ALL
    SELECT 'cuisine_rating', NULL, cuisine, count(*), avg(rating) FROM pieces GROUP BY ALL
)
SELECT section,
       row_number() OVER (PARTITION BY section
                          ORDER BY if(section = 'popularity', entries, round(avg_rating, 9)) DESC, city, cuisine)::INT AS rank_no,
       city, cuisine, entries, avg_rating
FROM grouped
QUALIFY rank_no <= if(section = 'cuisine_rating', 10, 20)
