WITH members AS (
    SELECT *, EXISTS (FROM subjects WHERE teacher_id = person_id) AS busy FROM persons WHERE department_id IS NOT NULL
)
SELECT
    department_id,
    min(department_name) AS department_name,
    count(*) FILTER (on_faculty) AS n_teachers,
    count(*) FILTER (on_faculty AND NOT busy) AS n_idle
FROM members
GROUP BY department_id
HAVING n_teachers = 0 OR n_idle > 0
