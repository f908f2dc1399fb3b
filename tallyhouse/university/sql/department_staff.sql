WITH departments AS (
    SELECT department_id, min(department_name) AS department_name
    FROM persons
    WHERE department_id IS NOT NULL
    GROUP BY ALL
),
teachers AS (SELECT department_id, person_id, surname1, surname2, first_name FROM persons WHERE on_faculty)
SELECT
    *,
    row_number() OVER (
        ORDER BY
            lower(strip_accents(department_name)) NULLS FIRST,
            lower(strip_accents(surname1)) NULLS FIRST,
            lower(strip_accents(surname2)) NULLS FIRST,
            lower(strip_accents(first_name)) NULLS FIRST,
            department_id,
            person_id
    ) AS place
FROM departments LEFT JOIN teachers USING (department_id)
