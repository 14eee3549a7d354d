SELECT cost, rating, count(*) AS restaurants FROM restaurants GROUP BY cost, rating
