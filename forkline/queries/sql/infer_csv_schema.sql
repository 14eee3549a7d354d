SELECT file_id, column_no, count(*) AS records, count(nullif(cell, '')) AS filled_cells,
       count(number_in(cell)) AS number_cells,
       CASE WHEN filled_cells = 0 OR number_cells < filled_cells THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '([ \t\r\n]*[+-]?[0-9]{1,18}[ \t\r\n]*)?')) THEN 'integer'
            ELSE 'double' END AS inferred_type
FROM (SELECT file_id, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell FROM export_records)
GROUP BY file_id, column_no
