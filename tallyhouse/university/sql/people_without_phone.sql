SELECT person_id, first_name || ' ' || surname1 || ' ' || surname2 AS full_name
FROM persons
WHERE phone IS NULL AND ends_with(lower(strip_accents(tax_id)), 'k')
