SELECT subject_id, subject_name, term, study_year, degree_id, degree_name, teacher_id
FROM subjects
