SELECT restaurant_id, city, count(*) AS times_matched, count(*) FILTER (rank_no <= 15) AS times_shown,
       count(*) FILTER (rank_no = 1) AS times_first, avg(rank_no) FILTER (rank_no <= 15) AS avg_rank
FROM ranked_matches
GROUP BY restaurant_id, city
