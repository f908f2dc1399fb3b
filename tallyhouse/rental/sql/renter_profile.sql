WITH activity AS (
    SELECT customer_id, count(*) AS n_rentals, max(rented_at) AS last_rented_at FROM rentals GROUP BY ALL
),
paid AS (
    SELECT rentals.customer_id, count(*) AS n_payments, sum(amount) AS total
    FROM rentals JOIN payments USING (rental_id)
    GROUP BY ALL
),
owed AS (
    SELECT customer_id, sum(rental_rate) AS due
    FROM rentals ANTI JOIN payments USING (rental_id) JOIN inventory USING (inventory_id) JOIN films USING (film_id)
    GROUP BY ALL
),
favourites AS (
    SELECT customer_id, category_id AS top_category_id
    FROM rentals JOIN inventory USING (inventory_id) JOIN film_categories USING (film_id)
    GROUP BY customer_id, category_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT
    customer_id,
    coalesce(n_rentals, 0) AS n_rentals,
    last_rented_at,
    coalesce(total, 0)::DECIMAL(20, 2) AS revenue,
    coalesce(due, 0)::DECIMAL(20, 2) AS balance_due,
    coalesce(n_payments >= 40 AND total >= 500, false)::TINYINT AS is_vip,
    top_category_id
FROM renters
LEFT JOIN activity USING (customer_id)
LEFT JOIN paid USING (customer_id)
LEFT JOIN owed USING (customer_id)
LEFT JOIN favourites USING (customer_id)
