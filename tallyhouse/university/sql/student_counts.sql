SELECT
    count(*) FILTER (lower(strip_accents(sex)) = 'm') AS n_women,
    count(*) FILTER (birth_date BETWEEN DATE '1999-01-01' AND DATE '1999-12-31') AS n_born_1999
FROM persons
WHERE lower(strip_accents(kind)) = 'alumno'
