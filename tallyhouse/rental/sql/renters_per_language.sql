WITH languages AS (SELECT language_id, min(language_name) AS language_name FROM films GROUP BY ALL),
audiences AS (
    SELECT language_id, count(DISTINCT customer_id) AS n_customers
    FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
    WHERE date_trunc('month', rented_at) = DATE '2025-03-01'
    GROUP BY ALL
)
SELECT * FROM languages JOIN audiences USING (language_id)
