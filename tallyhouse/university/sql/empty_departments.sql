SELECT department_id, min(department_name) AS department_name
FROM persons
WHERE department_id IS NOT NULL
GROUP BY department_id
HAVING NOT bool_or(on_faculty)
