SELECT * FROM (
    SELECT file_id, cells[1] AS name, cells[2] AS city, cells[6] AS cuisines,
           number_in(rating_cell) AS rating, number_in(cost_cell) AS cost, number_in(votes_cell) AS votes
    FROM (SELECT *, cells[7] AS cost_cell, cells[8] AS rating_cell, cells[9] AS votes_cell FROM export_records)
    WHERE NOT list_bool_or([is_missing(cell) FOR cell IN cells])
)
WHERE rating IS NOT NULL AND cost IS NOT NULL AND votes IS NOT NULL
