-- All records of the delivered files, with their cells in the usual order. A Latin-1 byte is its own code point.
WITH texts AS (
    SELECT file_id, array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(csv_bytes), '..')], '') AS text
    FROM listing_files
), records AS (
    SELECT file_id, [line FOR line IN lines IF line <> ''][1] AS header, unnest([line FOR line IN lines IF line <> ''][2:]) AS record
    FROM (SELECT *, regexp_extract_all(text, '(("[^"]*")+|[^,\r\n]*)(,(("[^"]*")+|[^,\r\n]*))*') AS lines FROM texts)
), split AS (
    SELECT file_id, header, regexp_extract_all(record || ',', '(("[^"]*")+|[^,]*),', 1) AS cells FROM records
)
SELECT file_id, header, [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END FOR cell IN cells] AS cells
FROM split
