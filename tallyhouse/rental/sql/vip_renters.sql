SELECT *, (n_payments >= 40 AND revenue >= 500)::TINYINT AS is_vip
FROM (
    SELECT renters.customer_id, count(payment_id) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM renters
    LEFT JOIN rentals USING (customer_id)
    LEFT JOIN payments USING (rental_id)
    GROUP BY ALL
)
