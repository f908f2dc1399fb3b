WITH teachers AS (
    SELECT
        person_id, if(department_id IS NULL, NULL, department_name) AS department_name, surname1, surname2, first_name
    FROM persons
    WHERE on_faculty
)
SELECT
    *,
    row_number() OVER (
        ORDER BY
            lower(strip_accents(department_name)) NULLS FIRST,
            lower(strip_accents(surname1)) NULLS FIRST,
            lower(strip_accents(surname2)) NULLS FIRST,
            lower(strip_accents(first_name)) NULLS FIRST,
            person_id
    ) AS place
FROM teachers
