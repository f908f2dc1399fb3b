SELECT film_id, count(*) AS n_rentals, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM rentals JOIN inventory USING (inventory_id)
WHERE film_id IS NOT NULL AND rented_at >= TIMESTAMP '2024-04-01'
GROUP BY film_id
QUALIFY n_rentals * 1000 >= n_total
