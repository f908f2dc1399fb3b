SELECT person_id, first_name || ' ' || surname1 || ' ' || surname2 AS full_name
FROM persons
WHERE NOT on_faculty
