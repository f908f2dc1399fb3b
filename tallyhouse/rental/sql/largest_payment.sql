SELECT renters.customer_id, first_name, last_name, amount
FROM renters
JOIN rentals USING (customer_id)
JOIN payments USING (rental_id)
WHERE paid_at >= TIMESTAMP '2024-04-01'
QUALIFY row_number() OVER (ORDER BY amount DESC NULLS LAST, renters.customer_id) = 1
