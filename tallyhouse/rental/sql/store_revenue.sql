SELECT store_id, sum(amount)::DECIMAL(20, 2) AS revenue
FROM payments JOIN rentals USING (rental_id) JOIN inventory USING (inventory_id)
WHERE store_id IS NOT NULL AND paid_at >= TIMESTAMP '2024-10-01'
GROUP BY ALL
