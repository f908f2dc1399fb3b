SELECT
    film_id,
    'La película "' || title || '" no ha sido alquilada en el último año.' AS message,
    TIMESTAMP '2025-04-01 02:00:00' AS alerted_at
FROM films LEFT JOIN inventory USING (film_id) LEFT JOIN rentals USING (inventory_id)
GROUP BY film_id, title
HAVING count(*) FILTER (rented_at >= TIMESTAMP '2024-04-01') = 0
