WITH categories AS (SELECT category_id, min(category_name) AS category_name FROM film_categories GROUP BY ALL),
lines AS (
    SELECT
        category_id,
        count(DISTINCT rental_id) AS n_rentals,
        count(*) AS n_lines,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM rentals
    LEFT JOIN payments USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film_categories USING (film_id)
    GROUP BY ALL
)
SELECT * FROM categories JOIN lines USING (category_id)
