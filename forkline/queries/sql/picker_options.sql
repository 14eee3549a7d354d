SELECT 'city' AS picker, row_number() OVER (ORDER BY min(restaurant_id)) AS rank_no, city AS choice
FROM restaurants GROUP BY city
UNION ALL
SELECT 'cuisine', 1, 'All'
UNION ALL
SELECT 'cuisine', 1 + row_number() OVER (ORDER BY cuisines), cuisines FROM restaurants GROUP BY cuisines
