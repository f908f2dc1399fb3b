SELECT *, row_number() OVER (ORDER BY n_rentals DESC, staff_id)::INT AS place
FROM (
    SELECT staff_id, count(*) AS n_rentals
    FROM rentals JOIN inventory USING (inventory_id) JOIN film_categories USING (film_id)
    WHERE staff_id IS NOT NULL AND lower(strip_accents(category_name)) = 'accion'
    GROUP BY ALL
)
QUALIFY place <= 5
