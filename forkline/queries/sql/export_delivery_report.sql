WITH judged AS (
    SELECT file_id,
           CASE WHEN NOT list_has_all(
                    string_split(header, ','),
                    ['Restaurant Name', 'City', 'Cuisines', 'Average Cost for two', 'Aggregate rating', 'Votes']
                ) THEN 'foreign_header'
                WHEN len(cells) <> 9 THEN 'cell_count'
                WHEN list_bool_or([is_missing(cell) FOR cell IN cells]) THEN 'missing_cell'
                WHEN list_bool_or([number_in(cell) IS NULL FOR cell IN cells[7:9]]) THEN 'not_a_number'
                ELSE 'accepted' END AS outcome
    FROM delivered_records
), originals AS (
    SELECT file_id, first_value(CASE WHEN csv_bytes IS NOT NULL THEN file_id END)
                    OVER (PARTITION BY csv_bytes ORDER BY delivered_at, file_id) AS original
    FROM listing_files
)
SELECT file_id, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'foreign_header') AS foreign_header, count(*) FILTER (outcome = 'cell_count') AS cell_count,
       count(*) FILTER (outcome = 'missing_cell') AS missing_cell, count(*) FILTER (outcome = 'not_a_number') AS not_a_number,
       nullif(original, file_id) AS repeats_file
FROM originals LEFT JOIN judged USING (file_id)
GROUP BY file_id, original
