SELECT
    *,
    CASE
        WHEN student_id IS NULL OR subject_id IS NULL OR start_year IS NULL THEN 'null_key'
        WHEN student_id NOT IN (SELECT person_id FROM persons) THEN 'unknown_student'
        WHEN subject_id NOT IN (SELECT subject_id FROM subjects) THEN 'unknown_subject'
        WHEN n_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS verdict
FROM (SELECT student_id, subject_id, start_year, count(*) AS n_rows FROM enrolments GROUP BY ALL)
