SELECT *, row_number() OVER (ORDER BY n_rentals DESC, customer_id) AS place
FROM (
    SELECT customer_id, first_name, last_name, count(*) AS n_rentals
    FROM rentals
    JOIN inventory USING (inventory_id)
    JOIN film_categories USING (film_id)
    JOIN renters USING (customer_id)
    WHERE lower(strip_accents(category_name)) = 'comedia'
    GROUP BY ALL
)
