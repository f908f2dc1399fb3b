WITH unpaid AS (
    SELECT customer_id, rental_rate
    FROM rentals ANTI JOIN payments USING (rental_id) JOIN inventory USING (inventory_id) JOIN films USING (film_id)
)
SELECT customer_id, coalesce(sum(rental_rate), 0)::DECIMAL(20, 2) AS balance_due
FROM renters LEFT JOIN unpaid USING (customer_id)
GROUP BY ALL
