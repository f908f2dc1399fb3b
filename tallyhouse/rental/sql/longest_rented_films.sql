WITH rented AS (
    SELECT film_id, count(*) AS n_rentals
    FROM rentals JOIN inventory USING (inventory_id)
    WHERE rented_at >= TIMESTAMP '2024-04-01'
    GROUP BY ALL
)
SELECT
    film_id, title, running_minutes, n_rentals,
    row_number() OVER (ORDER BY running_minutes DESC NULLS LAST, film_id)::INT AS place
FROM films JOIN rented USING (film_id)
QUALIFY place <= 5
