SELECT category_id, min(category_name) AS category_name, count(rental_id) AS n_rentals
FROM film_categories LEFT JOIN inventory USING (film_id) LEFT JOIN rentals USING (inventory_id)
GROUP BY ALL
