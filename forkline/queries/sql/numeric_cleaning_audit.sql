WITH texts AS (
    SELECT column_name, raw_text, count(*) AS listing_count,
           replace(raw_text, ',', '') AS no_commas, regexp_replace(raw_text, '[^0-9.]', '', 'g') AS digits
    FROM listings UNPIVOT (raw_text FOR column_name IN (aggregate_rating, average_cost_for_two, votes))
    GROUP BY column_name, raw_text
)
SELECT column_name, raw_text, listing_count,
       number_in(raw_text) AS coerced, number_in(no_commas) AS strip_comma, number_in(digits) AS strip_all,
       (coerced IS DISTINCT FROM strip_comma) OR (coerced IS DISTINCT FROM strip_all) AS disagree
FROM texts
