-- Each clean listing once for every distinct cuisine that it serves.
SELECT * FROM (SELECT *, unnest(list_distinct(string_split(cuisines, ', '))) AS cuisine FROM restaurants)
WHERE cuisine <> ''
