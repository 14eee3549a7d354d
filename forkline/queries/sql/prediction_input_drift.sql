WITH listed AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS position,
           count(*) OVER (PARTITION BY feature) AS n
    FROM (UNPIVOT (SELECT votes, cost FROM restaurants) ON votes, cost INTO NAME feature VALUE value)
), asked AS (
    UNPIVOT (SELECT requested_at::DATE AS day, votes, cost_for_two AS cost FROM (SELECT DISTINCT * FROM prediction_requests))
    ON votes, cost INTO NAME feature VALUE value
), bins AS (
    SELECT feature, lag(upper, 1, '-inf'::DOUBLE) OVER (PARTITION BY feature ORDER BY upper) AS lower, upper
    FROM (
        SELECT feature, value AS upper FROM listed WHERE position IN [ceil(i * n / 10) FOR i IN range(1, 10)]
        UNION
        SELECT feature, 'inf'::DOUBLE FROM listed
    )
), learnt AS (
    SELECT feature, lower, upper, min(value) AS lowest, max(value) AS highest,
           (count(*) FILTER (value > lower AND value <= upper) + 1) / (count(*) + count(*) OVER (PARTITION BY feature)) AS q
    FROM bins JOIN listed USING (feature)
    GROUP BY feature, lower, upper
), daily AS (
    SELECT day, feature, q, count(*) AS requests, count(*) FILTER (value NOT BETWEEN lowest AND highest) AS out_of_range,
           (count(*) FILTER (value > lower AND value <= upper) + 1)
               / (count(*) + count(*) OVER (PARTITION BY day, feature)) AS p
    FROM learnt JOIN asked USING (feature)
    GROUP BY day, feature, upper, q
)
SELECT day, feature, requests, out_of_range, sum((p - q) * ln(p / q)) AS psi
FROM daily
GROUP BY ALL
