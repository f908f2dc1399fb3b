WITH categories AS (SELECT category_id, min(category_name) AS category_name FROM film_categories GROUP BY ALL),
earned AS (
    SELECT category_id, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM payments
    JOIN rentals USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film_categories USING (film_id)
    WHERE paid_at >= TIMESTAMP '2025-01-01'
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, category_id)::INT AS place
FROM categories JOIN earned USING (category_id)
QUALIFY place <= 5
