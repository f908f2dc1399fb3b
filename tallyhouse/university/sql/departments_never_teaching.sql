WITH teaching AS (
    SELECT department_id
    FROM enrolments JOIN subjects USING (subject_id) JOIN persons ON person_id = teacher_id
    WHERE on_faculty
)
SELECT department_id, min(department_name) AS department_name, count(*) FILTER (on_faculty) AS n_teachers
FROM persons ANTI JOIN teaching USING (department_id)
WHERE department_id IS NOT NULL
GROUP BY ALL
