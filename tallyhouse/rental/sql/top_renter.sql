SELECT customer_id, count(*) AS n_rentals
FROM rentals
WHERE rented_at >= TIMESTAMP '2024-10-01'
GROUP BY customer_id
QUALIFY row_number() OVER (ORDER BY n_rentals DESC, customer_id NULLS LAST) = 1
