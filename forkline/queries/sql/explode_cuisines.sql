SELECT restaurant_id, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS cuisine,
       CASE WHEN NOT is_missing(l.city) THEN l.city END AS city, number_in(aggregate_rating) AS rating
FROM (SELECT *, CASE WHEN is_missing(cuisines) THEN [NULL] ELSE string_split(cuisines, ', ') END AS pieces FROM listings) l
WHERE NOT is_missing(aggregate_rating) AND NOT is_missing(votes)
