WITH salvaged AS (
    SELECT city, cuisines, number_in(rating_digits) AS rating, number_in(cost_digits) AS cost
    FROM (SELECT *, regexp_replace(aggregate_rating, '[^0-9.]', '', 'g') AS rating_digits,
                 regexp_replace(average_cost_for_two, '[^0-9.]', '', 'g') AS cost_digits
          FROM listings)
    WHERE rating IS NOT NULL AND cost IS NOT NULL
), grouped AS (
    SELECT 'cities' AS section, nullif(city, '') AS label, avg(rating) AS avg_rating,
           count(*) AS total_restaurants, avg(cost) AS avg_cost
    FROM salvaged GROUP BY ALL
    UNION ALL
    SELECT 'cuisines', nullif(cuisines, ''), avg(rating), count(*), NULL FROM salvaged GROUP BY ALL
)
SELECT section,
       row_number() OVER (PARTITION BY section
                          ORDER BY round(avg_rating, 9) DESC, total_restaurants DESC, label NULLS LAST)::INT AS rank_no,
       label, avg_rating, total_restaurants, avg_cost
FROM grouped
QUALIFY rank_no <= 20
