SELECT *, row_number() OVER (ORDER BY n_subjects DESC, person_id) AS place
FROM (
    SELECT
        person_id, first_name, surname1, surname2,
        (SELECT count(*) FROM subjects WHERE teacher_id = person_id) AS n_subjects
    FROM persons
    WHERE on_faculty
)
