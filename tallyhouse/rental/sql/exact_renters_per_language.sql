SELECT
    language_id,
    coalesce(month, 'all') AS period,
    count(*) AS n_rentals,
    count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, strftime(rented_at, '%Y-%m') AS month FROM rentals WHERE rented_at IS NOT NULL)
JOIN inventory USING (inventory_id)
JOIN films USING (film_id)
WHERE language_id IS NOT NULL
GROUP BY language_id, ROLLUP (month)
