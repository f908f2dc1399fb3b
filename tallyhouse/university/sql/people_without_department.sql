SELECT
    person_id,
    first_name || ' ' || surname1 || ' ' || surname2 AS full_name,
    on_faculty,
    lower(strip_accents(kind)) IS NOT DISTINCT FROM 'profesor' AS is_professor
FROM persons
WHERE NOT on_faculty OR department_id IS NULL
