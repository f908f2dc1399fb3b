SELECT person_id, first_name, surname1, surname2, department_id, department_name
FROM persons
WHERE on_faculty AND department_id IS NOT NULL AND NOT EXISTS (FROM subjects WHERE teacher_id = person_id)
