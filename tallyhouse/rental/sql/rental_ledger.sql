SELECT
    rental_id,
    date_trunc('month', rented_at)::DATE AS month_start,
    customer_id, staff_id, rented_at, returned_at, film_id, store_id, language_id, rental_rate,
    (SELECT coalesce(list(category_id ORDER BY category_id), []) FROM film_categories
     WHERE film_id = inventory.film_id) AS category_ids,
    (SELECT count(*) FROM payments WHERE rental_id = rentals.rental_id) AS n_payments,
    (SELECT coalesce(sum(amount), 0) FROM payments WHERE rental_id = rentals.rental_id)::DECIMAL(20, 2) AS revenue
FROM rentals LEFT JOIN inventory USING (inventory_id) LEFT JOIN films USING (film_id)
