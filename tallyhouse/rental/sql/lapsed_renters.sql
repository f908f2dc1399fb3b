SELECT customer_id, first_name, last_name, email, city_id, city_name, is_active, created_at
FROM renters
WHERE customer_id NOT IN (SELECT customer_id FROM rentals WHERE rented_at >= TIMESTAMP '2024-04-01')
