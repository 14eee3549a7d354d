WITH sides AS (
    SELECT 'north' AS side, * FROM edges WHERE contains(dst, 'North Indian')
    UNION ALL
    SELECT 'south', * FROM edges WHERE contains(dst, 'South Indian')
), grouped AS (
    SELECT 'in_degree' AS section, dst, count(*) AS edge_count FROM edges GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'edge_rating' AS section, src, dst, avg(rating) AS avg_rating FROM edges GROUP BY ALL
    UNION ALL BY NAME
    SELECT side || '_count' AS section, src, count(*) AS edge_count FROM sides GROUP BY ALL
    UNION ALL BY NAME
    SELECT side || '_rating' AS section, src, dst, avg(rating) AS avg_rating FROM sides GROUP BY ALL
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY edge_count DESC, round(avg_rating, 9) DESC, src, dst)::INT AS rank_no,
       src, dst, edge_count, avg_rating
FROM grouped
QUALIFY rank_no <= 20
