SELECT subject_id, subject_name, study_year, coalesce(study_year = 3, false) AS in_year
FROM subjects
WHERE degree_id = 7 AND term = 1
