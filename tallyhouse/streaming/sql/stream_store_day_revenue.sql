SELECT store_id, paid_at::DATE AS paid_date, count(*) AS n_payments, sum(amount)::DECIMAL(20, 2) AS revenue
FROM payments JOIN rentals USING (rental_id) JOIN inventory USING (inventory_id)
WHERE store_id IS NOT NULL AND paid_at IS NOT NULL
GROUP BY ALL
