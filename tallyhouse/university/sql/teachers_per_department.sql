SELECT *, row_number() OVER (ORDER BY n_teachers DESC, department_name NULLS FIRST) AS place
FROM (
    SELECT min(department_name) AS department_name, count(*) AS n_teachers
    FROM persons
    WHERE on_faculty AND department_id IS NOT NULL
    GROUP BY lower(strip_accents(persons.department_name))
)
