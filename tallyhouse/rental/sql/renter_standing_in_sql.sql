SELECT
    customer_id,
    n_requests,
    (SELECT coalesce(sum(amount), 0) FROM payments
     WHERE customer_id = callers.customer_id AND year(paid_at) = 2024)::DECIMAL(20, 2) AS revenue,
    (SELECT count(*) >= 40 AND coalesce(sum(amount), 0) >= 500
     FROM renters JOIN rentals USING (customer_id) JOIN payments USING (rental_id)
     WHERE renters.customer_id = callers.customer_id)::TINYINT AS is_vip
FROM (
    SELECT customer_id, count(DISTINCT change_id) AS n_requests
    FROM change_feed WHERE change_type = 'rental_insert' GROUP BY customer_id
) AS callers
