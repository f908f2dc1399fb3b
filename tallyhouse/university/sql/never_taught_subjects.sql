SELECT subject_id, subject_name, department_id, department_name
FROM subjects JOIN persons ON person_id = teacher_id
WHERE on_faculty
    AND department_id IS NOT NULL
    AND NOT EXISTS (FROM enrolments WHERE enrolments.subject_id = subjects.subject_id)
