SELECT restaurant_id, city, name, cost, rating
FROM restaurants r
WHERE NOT EXISTS (
    SELECT 1 FROM restaurants other
    WHERE other.city = r.city AND other.cost <= r.cost AND other.rating >= r.rating
      AND (other.cost < r.cost OR other.rating > r.rating)
)
