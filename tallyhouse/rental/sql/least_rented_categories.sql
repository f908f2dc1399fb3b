WITH categories AS (SELECT category_id, min(category_name) AS category_name FROM film_categories GROUP BY ALL),
rented AS (
    SELECT category_id, count(*) AS n_rentals
    FROM rentals JOIN inventory USING (inventory_id) JOIN film_categories USING (film_id)
    WHERE rented_at >= TIMESTAMP '2024-04-01'
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY n_rentals, category_id)::INT AS place
FROM categories JOIN rented USING (category_id)
QUALIFY place <= 5
