SELECT subject_id, subject_name
FROM subjects
WHERE NOT EXISTS (FROM persons WHERE person_id = teacher_id AND on_faculty)
