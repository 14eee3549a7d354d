WITH names AS (
    SELECT type, folded(text) AS name, count(DISTINCT restaurant_id) AS restaurants
    FROM (
        SELECT restaurant_id, 'city' AS type, city AS text FROM restaurants
        UNION ALL
        SELECT restaurant_id, 'cuisine', unnest(string_split(cuisines, ', ')) FROM restaurants
    )
    GROUP BY ALL
), occurrences AS (
    SELECT * EXCLUDE (text), start + length(name) AS stop
    FROM (
        SELECT question_id, text, names.*, unnest(range(1, length(text) + 1)) AS start
        FROM questions JOIN names ON name <> '' AND contains(text, name)
    )
    WHERE substr(text, start, length(name)) = name
      AND NOT regexp_matches(text[start - 1] || text[start + length(name)], '[\pL\p{Nd}]')
)
SELECT DISTINCT question_id, type, name, restaurants
FROM occurrences own
WHERE NOT EXISTS (
    SELECT 1 FROM occurrences longer
    WHERE longer.question_id = own.question_id AND longer.start <= own.start AND longer.stop >= own.stop
      AND longer.name <> own.name
)
