SELECT category_id, min(category_name) AS category_name, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM film_categories
LEFT JOIN inventory USING (film_id)
LEFT JOIN rentals USING (inventory_id)
LEFT JOIN payments USING (rental_id)
GROUP BY ALL
