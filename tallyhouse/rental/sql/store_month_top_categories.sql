WITH paid AS (
    SELECT store_id, date_trunc('month', paid_at)::DATE AS month_start, film_id, amount
    FROM payments JOIN rentals USING (rental_id) JOIN inventory USING (inventory_id)
    WHERE store_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL
),
categories AS (
    SELECT store_id, month_start, category_id, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM paid JOIN film_categories USING (film_id)
    GROUP BY ALL
),
stores AS (SELECT store_id, month_start, sum(amount)::DECIMAL(20, 2) AS store_revenue FROM paid GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY store_id, month_start ORDER BY revenue DESC, category_id)::INT AS place
FROM categories JOIN stores USING (store_id, month_start)
QUALIFY place <= 5
