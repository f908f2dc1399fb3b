SELECT person_id, tax_id, first_name, surname1, surname2, phone, sex, kind, birth_date
FROM persons
WHERE lower(strip_accents(kind)) = 'alumno'
QUALIFY row_number() OVER (ORDER BY birth_date DESC NULLS LAST, person_id) = 1
