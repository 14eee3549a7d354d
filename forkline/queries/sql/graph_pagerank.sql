WITH RECURSIVE arcs AS (
    SELECT city AS id, 'city' AS type, cuisine AS to_id, 'cuisine' AS to_type, count(*) AS weight FROM offers GROUP BY ALL
    UNION ALL
    SELECT cuisine, 'cuisine', city, 'city', count(*) FROM offers GROUP BY ALL
), vertices AS (
    SELECT id, type, sum(weight)::BIGINT AS weighted_degree, count(*) OVER () AS n FROM arcs GROUP BY id, type
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM vertices
    UNION ALL
    SELECT step + 1, v.id, v.type, v.weighted_degree, v.n, 0.15 / v.n + 0.85 * sum(s.score * weight / s.weighted_degree)
    FROM scores s JOIN arcs USING (id, type) JOIN vertices v ON v.id = to_id AND v.type = to_type
    WHERE step < 20
    GROUP BY step, v.id, v.type, v.weighted_degree, v.n
)
SELECT id, type, weighted_degree, score FROM scores WHERE step = 20
