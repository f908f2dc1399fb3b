SELECT *, row_number() OVER (ORDER BY n_rentals, category_id)::INT AS place
FROM (
    SELECT
        category_id,
        min(category_name) AS category_name,
        count(*) FILTER (rented_at >= TIMESTAMP '2024-04-01') AS n_rentals
    FROM film_categories LEFT JOIN inventory USING (film_id) LEFT JOIN rentals USING (inventory_id)
    GROUP BY ALL
)
QUALIFY place <= 5
