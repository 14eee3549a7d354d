-- The records of the delivered files that have nine cells.
SELECT * FROM delivered_records WHERE len(cells) = 9
