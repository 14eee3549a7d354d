WITH cells AS (
    SELECT *, NOT is_missing(cell) AND number_in(cell) IS NULL AS is_text,
           column_name IN ('average_cost_for_two', 'aggregate_rating', 'votes') AS is_measure,
           is_missing(cell) OR (is_measure AND is_text) AS spoils
    FROM listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE restaurant_id)))
)
SELECT column_name, count(restaurant_id) AS total_rows, count(*) FILTER (cell IS NULL) AS null_cells,
       count(cell) FILTER (is_missing(cell)) AS marker_cells,
       count(*) FILTER (is_text AND (is_measure OR column_name IN ('longitude', 'latitude'))) AS non_numbers,
       count(*) FILTER (spoils AND faults = 1) AS only_fault
FROM (SELECT *, count(*) FILTER (spoils) OVER (PARTITION BY restaurant_id) AS faults FROM cells)
RIGHT JOIN (SELECT column_name FROM (DESCRIBE listings) WHERE column_name <> 'restaurant_id') USING (column_name)
GROUP BY column_name
