SELECT request_id, coalesce(list(restaurant_id ORDER BY rank_no) FILTER (rank_no <= 15), []) AS restaurant_ids,
       least(count(restaurant_id), 20) AS results
FROM (SELECT DISTINCT request_id FROM recommend_requests) LEFT JOIN ranked_matches USING (request_id)
GROUP BY request_id
