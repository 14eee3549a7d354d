WITH RECURSIVE holders AS (
    SELECT restaurant_id, [cuisine] AS items FROM offers
    UNION ALL
    SELECT restaurant_id, list_append(h.items, o.cuisine)
    FROM holders h JOIN offers o USING (restaurant_id)
    WHERE o.cuisine > h.items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.items, o.cuisine) >= (SELECT greatest(5, count(*) / 1000) FROM restaurants)
)
SELECT array_to_string(items, ', ') AS cuisines, len(items)::INT AS set_size, count(*) AS restaurants,
       count(*) / (SELECT count(*) FROM restaurants) AS support
FROM holders
WHERE len(items) > 1
GROUP BY items
