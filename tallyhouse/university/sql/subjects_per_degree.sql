SELECT *, row_number() OVER (ORDER BY n_subjects DESC, degree_name NULLS FIRST) AS place
FROM (
    SELECT min(degree_name) AS degree_name, count(*) AS n_subjects
    FROM subjects
    WHERE degree_id IS NOT NULL
    GROUP BY lower(strip_accents(subjects.degree_name))
)
