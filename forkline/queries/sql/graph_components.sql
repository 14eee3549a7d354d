WITH RECURSIVE arcs AS (
    SELECT src AS id, 'city' AS type, dst AS to_id, 'cuisine' AS to_type FROM edges
    UNION
    SELECT dst, 'cuisine', src, 'city' FROM edges
), labels(id, type, component) USING KEY (id, type) AS (
    SELECT id, type, min(if(type = 'city', id, to_id)) FROM arcs GROUP BY id, type
    UNION ALL
    SELECT to_id, to_type, min(changed.component)
    FROM labels changed JOIN arcs USING (id, type)
    JOIN recurring.labels known ON known.id = to_id AND known.type = to_type
    WHERE changed.component < known.component
    GROUP BY to_id, to_type
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
