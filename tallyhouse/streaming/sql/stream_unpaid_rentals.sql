SELECT rental_id, customer_id, rented_at
FROM rentals ANTI JOIN payments USING (rental_id)
