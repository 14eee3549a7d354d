SELECT src AS city, count(*) AS edge_count, count(*) FILTER (north) AS north_count, count(*) FILTER (south) AS south_count,
       count(*) FILTER (north AND south) AS both_count,
       avg(rating) FILTER (north) AS north_rating, avg(rating) FILTER (south) AS south_rating
FROM (SELECT *, contains(dst, 'North Indian') AS north, contains(dst, 'South Indian') AS south FROM edges)
GROUP BY src
HAVING bool_or(north OR south)
