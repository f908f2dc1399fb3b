SELECT *, row_number() OVER (ORDER BY store_id, rental_date) AS place
FROM (
    SELECT store_id, rented_at::DATE AS rental_date, count(*) AS n_rentals
    FROM rentals JOIN inventory USING (inventory_id)
    WHERE store_id IS NOT NULL AND rented_at >= TIMESTAMP '2025-01-01'
    GROUP BY ALL
)
