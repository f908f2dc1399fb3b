SELECT customer_id, coalesce(sum(amount) FILTER (year(paid_at) = 2024), 0)::DECIMAL(20, 2) AS revenue
FROM renters LEFT JOIN payments USING (customer_id)
GROUP BY ALL
