SELECT
    person_id, surname1, surname2, first_name,
    row_number() OVER (
        ORDER BY
            lower(strip_accents(surname1)) NULLS FIRST,
            lower(strip_accents(surname2)) NULLS FIRST,
            lower(strip_accents(first_name)) NULLS FIRST,
            person_id
    ) AS place
FROM persons
WHERE lower(strip_accents(kind)) = 'alumno'
